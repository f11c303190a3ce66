"""Readers for the raw landing files and the landing tables."""
