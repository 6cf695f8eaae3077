SELECT grouping(agency, job_category, posting_year)::INTEGER AS rolled_up,
       agency, job_category, posting_year,
       count(*) AS job_count,
       avg(avg_salary) AS mean_salary,
       max(avg_salary) AS max_salary
FROM (SELECT *, year(posting_date)::INTEGER AS posting_year FROM ${enrich_postings})
GROUP BY CUBE (agency, job_category, posting_year)
HAVING count(*) > 0
