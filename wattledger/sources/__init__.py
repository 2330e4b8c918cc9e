"""Readers and writers for input tables, the store, the supplier API, files and databases."""
