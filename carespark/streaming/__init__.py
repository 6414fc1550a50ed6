"""Structured Streaming jobs over the claim change feed and form submissions."""
