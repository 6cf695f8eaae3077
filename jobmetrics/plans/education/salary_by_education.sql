SELECT education_level, edu_rank,
       count(*) AS job_count,
       count(*) / sum(count(*)) OVER () AS job_share,
       min(avg_salary) AS min_salary,
       avg(avg_salary) AS mean_salary,
       max(avg_salary) AS max_salary
FROM ${enrich_postings}
GROUP BY education_level, edu_rank
