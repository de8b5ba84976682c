"""Batch jobs that publish to topics or keep stored tables up to date."""
