WITH merged AS MATERIALIZED ${merge_posting_updates}
FROM (
    WITH postings AS (FROM merged)
    SELECT job_category, count(*) AS job_count, avg(avg_salary) AS mean_salary
    FROM ${enrich_postings}
    GROUP BY job_category
)
