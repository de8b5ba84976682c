"""Structured Streaming jobs and utilities to run, stop and replay them."""
