SELECT job_category,
       count(*) AS job_count,
       if(count(DISTINCT edu_rank) > 1 AND count(DISTINCT avg_salary) > 1,
          round(corr(edu_rank, avg_salary), 6), NULL) AS edu_salary_corr
FROM ${enrich_postings}
WHERE edu_rank > 0
GROUP BY job_category
