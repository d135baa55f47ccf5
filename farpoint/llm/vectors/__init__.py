"""Near-duplicate detection for embeddings."""
