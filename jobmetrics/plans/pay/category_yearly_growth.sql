WITH yearly AS (
    SELECT job_category, year(posting_date)::INTEGER AS posting_year,
           count(*) AS job_count, avg(avg_salary) AS mean_salary
    FROM ${enrich_postings}
    GROUP BY ALL
)
SELECT y.*,
       y.job_count / earlier.job_count AS count_ratio,
       y.mean_salary / nullif(earlier.mean_salary, 0) AS salary_ratio
FROM yearly y
LEFT JOIN yearly earlier
  ON earlier.job_category IS NOT DISTINCT FROM y.job_category
 AND earlier.posting_year = y.posting_year - 1
