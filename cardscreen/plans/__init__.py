"""Batch jobs that populate and maintain the store: ingestion, profiles, screening and archives."""
