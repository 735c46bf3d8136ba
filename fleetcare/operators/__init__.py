"""DataFrame-to-DataFrame operators.  Inputs are typed tables; outputs are lazy plans."""
