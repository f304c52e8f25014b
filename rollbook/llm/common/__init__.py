"""Shared utilities for corpus operators: DataFrame transforms, span expressions and executor-side array helpers."""
