"""Streaming jobs that incrementally update tables from incoming Parquet files.

Each job processes all available files in its ``inbox`` and returns. When rerun with the same
output directory, it resumes from its checkpoint, so it can be scheduled at any interval.
Without an inbox, it backfills history by streaming the corresponding table in the database.
"""
