"""Ingestion of raw input tables and landing files into the warehouse."""
