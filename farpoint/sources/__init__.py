"""Readers and writers for input tables, CSV data sets, results, and scratch and versioned tables."""
