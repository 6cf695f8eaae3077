"""Models trained on postings: salary, job category, market segments and related skills."""
