"""Structured Streaming jobs over the record, line and put streams."""
