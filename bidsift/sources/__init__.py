"""Readers and writers for input tables, delivered CSV files, results and persisted state."""
