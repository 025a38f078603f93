"""Reusable DataFrame transformations, independent of input paths."""
