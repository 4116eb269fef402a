"""Structured Streaming versions of the summaries, audits and loads."""
