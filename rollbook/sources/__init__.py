"""Table readers and writers, and derived DataFrames shared across jobs."""
