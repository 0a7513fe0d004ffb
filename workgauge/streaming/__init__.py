"""Structured Streaming jobs that update tables as pages and deliveries arrive."""
