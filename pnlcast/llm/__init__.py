"""Operators that turn web pages and documents into language-model training data."""
