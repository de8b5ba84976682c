"""Data sources and sinks: archives, logs, topics and stored tables."""
