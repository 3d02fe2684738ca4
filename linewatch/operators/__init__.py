"""Reusable DataFrame transformations, independent of table storage."""
