SELECT job_category, salary_frequency, job_count,
       pays[(job_count + 3) // 4] AS q1_salary,
       pays[(job_count + 1) // 2] AS median_salary,
       pays[(3 * job_count + 3) // 4] AS q3_salary
FROM (
    SELECT job_category, salary_frequency, count(*) AS job_count,
           list(avg_salary ORDER BY avg_salary) AS pays
    FROM ${enrich_postings}
    GROUP BY ALL
)
