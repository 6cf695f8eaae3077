-- The median here is exact. The job's equals it in groups of a few thousand postings.
SELECT job_category,
       min(pay) AS min_salary,
       max(pay) AS max_salary,
       round(avg(pay)::DECIMAL(38, 8), 2)::DOUBLE AS avg_salary,
       quantile_disc(pay, 0.5) AS median_salary
FROM (SELECT job_category, avg_salary AS pay FROM ${enrich_postings})
GROUP BY ALL
