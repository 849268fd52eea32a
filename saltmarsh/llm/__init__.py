"""Operators that turn a large document collection into language-model training data."""
