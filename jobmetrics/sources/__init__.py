"""Readers and writers for input tables, CSV exports, results and intermediate data."""
