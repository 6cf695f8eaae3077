WITH listings AS MATERIALIZED (
    SELECT agency, job_id, posting_type, min(posting_date) AS posted, max(avg_salary) AS pay
    FROM ${enrich_postings}
    GROUP BY ALL
)
SELECT inside.agency,
       count(*) AS vacancy_count,
       count(*) FILTER (inside.pay > outside.pay) AS internal_pays_more,
       count(*) FILTER (inside.pay < outside.pay) AS external_pays_more,
       count(*) FILTER (inside.posted < outside.posted) AS internal_first,
       avg(outside.posted - inside.posted) AS mean_head_start_days
FROM listings inside
JOIN listings outside
    ON inside.agency IS NOT DISTINCT FROM outside.agency AND inside.job_id = outside.job_id
WHERE inside.posting_type = 'Internal' AND outside.posting_type = 'External'
GROUP BY ALL
