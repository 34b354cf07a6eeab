"""Structured Streaming jobs on the message topic. Each resumes from its checkpoint without data loss or duplicates."""
