"""Read-only reports over the record tables."""
