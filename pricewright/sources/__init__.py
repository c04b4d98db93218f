"""Readers and writers for input tables, stored tables, the price lake, CSV files and databases."""
