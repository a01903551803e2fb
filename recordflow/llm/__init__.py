"""Operators that turn raw web pages, documents and conversations into training data."""
