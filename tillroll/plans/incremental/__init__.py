"""Incremental loads that keep stored tables up to date without reprocessing the full history."""
