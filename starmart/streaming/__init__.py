"""Structured Streaming jobs over the review, tip and check-in feeds."""
