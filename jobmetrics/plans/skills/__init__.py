"""Demand, pay and co-occurrence metrics for the skills listed in postings."""
