"""Jobs that modify the record tables.

Each job reads a database directory and atomically publishes the updated database, including outcomes
and audit records, to an output directory. The input is never modified, so an interrupted job is safe
to rerun. If no output directory is given, a new one is created under the shared directory.
"""
