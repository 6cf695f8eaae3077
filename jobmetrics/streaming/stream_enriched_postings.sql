SELECT * FROM ${enrich_postings}
