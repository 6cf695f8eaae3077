"""Clean, enrich, label and audit the raw postings."""
