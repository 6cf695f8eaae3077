SELECT DISTINCT ON (agency) agency, business_title, avg_salary
FROM ${enrich_postings}
ORDER BY avg_salary DESC, business_title NULLS LAST
