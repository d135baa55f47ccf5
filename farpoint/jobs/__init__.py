"""Batch jobs that read input files and write results, run with ``python -m farpoint``."""
