"""Operators that turn raw text, pages and dialogues into training data."""
