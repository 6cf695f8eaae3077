"""Analyze education and experience requirements and their relationship to salary."""
