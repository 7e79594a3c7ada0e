"""Reusable DataFrame transformations that are safe to use on skewed keys."""
