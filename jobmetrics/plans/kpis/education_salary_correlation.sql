SELECT if(count(DISTINCT edu_rank) > 1 AND count(DISTINCT avg_salary) > 1,
          corr(edu_rank, avg_salary), NULL) AS edu_salary_corr
FROM ${enrich_postings}
WHERE edu_rank > 0
