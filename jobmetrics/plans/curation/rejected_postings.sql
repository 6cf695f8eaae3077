SELECT job_id, posting_type, agency, business_title, posting_date,
       salary_range_from, salary_range_to, reason, copies
FROM ${checked_postings}
WHERE reason IS NOT NULL
