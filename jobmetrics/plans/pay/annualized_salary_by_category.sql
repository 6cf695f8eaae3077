SELECT job_category,
       count(*) AS job_count,
       count(*) FILTER (periods > 1) AS converted_count,
       count(*) - count(periods) AS unknown_count,
       avg(avg_salary) AS mean_stated,
       avg(avg_salary * periods) AS mean_yearly
FROM (
    SELECT *, CASE lower(trim(salary_frequency, ' '))
                  WHEN 'annual' THEN 1 WHEN 'daily' THEN 260 WHEN 'hourly' THEN 2080
              END AS periods
    FROM ${enrich_postings}
)
GROUP BY ALL
