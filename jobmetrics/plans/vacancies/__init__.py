"""Vacancy metrics derived from postings: counts, durations and title families."""
