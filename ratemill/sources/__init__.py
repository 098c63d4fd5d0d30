"""Readers and writers for Parquet tables, raw CSV input, score logs, saved hyperparameters and job outputs."""
