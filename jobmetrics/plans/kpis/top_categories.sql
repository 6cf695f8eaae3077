SELECT job_category,
       count(*) AS job_count,
       round(avg(avg_salary)::DECIMAL(38, 8), 2)::DOUBLE AS avg_sal
FROM ${enrich_postings}
GROUP BY ALL
ORDER BY job_count DESC, job_category NULLS LAST
LIMIT 10
