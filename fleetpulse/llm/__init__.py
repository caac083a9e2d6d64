"""Operators that prepare text collections as language-model training data."""
