"""Validate and load delivered CSV exports."""
