SELECT job_id, posting_type,
       count(*) AS row_count,
       min(avg_salary) AS min_salary,
       max(avg_salary) AS max_salary,
       min(posting_date) AS first_posted,
       max(posting_date) AS last_posted
FROM ${enrich_postings}
WHERE job_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
