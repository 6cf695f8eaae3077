"""Pay distributions, trends, and comparisons across postings and agencies."""
