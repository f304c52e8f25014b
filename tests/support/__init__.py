"""Test data, comparison helpers and sequential reference implementations of the order-dependent jobs."""
