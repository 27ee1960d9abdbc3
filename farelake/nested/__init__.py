"""Normalize nested JSON into relational tables and denormalize flat rows into nested ones."""
