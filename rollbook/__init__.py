"""Rollbook: reports, validation and ordered writes for academic records, on Apache Spark.

Every job is a function that takes a Spark session and a database directory and returns a DataFrame.
Run ``python -m rollbook --help`` to list the jobs.
"""

__version__ = "0.1.0"
