"""Helpers that control Spark execution plans: lineage truncation and skewed joins."""
