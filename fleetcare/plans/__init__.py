"""Runnable jobs.  Each takes a session, the folder holding the tables, and parameters,
and returns the job's result DataFrame with its published columns."""
