"""Structured Streaming jobs that keep current tables and reports up to date."""
