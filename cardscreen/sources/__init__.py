"""Readers for the input sources: CSV files, relational tables and the message topic."""
