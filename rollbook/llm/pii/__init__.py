"""Detect and redact personal data (PII) using only built-in Spark functions."""
