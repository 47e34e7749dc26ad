"""Operators that turn a raw text corpus into training data: mixing, quality, duplicates, safety, tokens."""
