"""Operators that turn raw text, web pages and embeddings into language-model training data."""
