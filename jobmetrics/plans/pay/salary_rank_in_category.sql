SELECT job_id, posting_type, job_category, business_title, avg_salary,
       rank() OVER (PARTITION BY job_category ORDER BY avg_salary DESC) AS pay_rank,
       cume_dist() OVER (PARTITION BY job_category ORDER BY avg_salary) AS share_at_or_below
FROM ${enrich_postings}
