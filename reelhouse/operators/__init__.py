"""Relational operators of the warehouse, each a DataFrame-to-DataFrame function."""
