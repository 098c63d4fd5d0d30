"""Structured Streaming jobs that score records and track hyperparameter searches as rows arrive."""
