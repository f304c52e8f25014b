"""Distributed checks for the declared integrity constraints, which Parquet does not enforce."""
