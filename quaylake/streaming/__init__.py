"""Incremental loading on Structured Streaming: bronze, silver and gold tables."""
