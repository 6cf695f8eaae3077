SELECT *,
       job_count / sum(job_count) OVER category AS band_share,
       sum(job_count) OVER (category ORDER BY band_from) / sum(job_count) OVER category
           AS cumulative_share
FROM (
    SELECT job_category, floor(avg_salary / 10000) * 10000 AS band_from, count(*) AS job_count
    FROM ${enrich_postings}
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY job_category)
