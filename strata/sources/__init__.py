"""Readers for landed files, catalog tables and rule tables."""
