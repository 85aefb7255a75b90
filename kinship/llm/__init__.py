"""Operators that turn raw web captures and documents into training data."""
