"""Structured Streaming jobs that keep the summaries current as ledger rows land."""
