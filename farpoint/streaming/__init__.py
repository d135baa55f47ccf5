"""Structured Streaming jobs that update results incrementally as deliveries arrive."""
