"""Column expressions for distances, seeded sampling, text parsing, scores and quality metrics."""
