SELECT year(posting_date)::INTEGER AS posting_year,
       education_level,
       count(*) AS job_count,
       avg(avg_salary) AS mean_salary
FROM ${enrich_postings}
WHERE salary_frequency = 'Annual'
GROUP BY ALL
