"""Tests for the corpus operators. All texts, people, credentials and conversations are synthetic."""
