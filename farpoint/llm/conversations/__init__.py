"""Detect and repair structural errors in chat transcripts."""
