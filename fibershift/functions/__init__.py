"""Reusable column expressions and the DataFrame transformations built on them."""
