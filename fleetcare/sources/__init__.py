"""Typed table loading, snapshot and export sinks, and upgrades of older table layouts."""
