"""Parquet storage on a shared file system: append-only logs, keyed tables and scratch space."""
