"""Composite plans and the runnable jobs that read tables and return DataFrames."""
