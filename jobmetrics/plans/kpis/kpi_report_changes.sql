WITH merged AS MATERIALIZED (SELECT * EXCLUDE (update_id) FROM ${merge_posting_updates}),
before AS MATERIALIZED ${kpi_report},
after AS MATERIALIZED (WITH postings AS (FROM merged) FROM ${kpi_report})
SELECT coalesce(before.kpi, after.kpi) AS kpi,
       coalesce(before.subject, after.subject) AS subject,
       CASE WHEN before.kpi IS NULL THEN 'entered'
            WHEN after.kpi IS NULL THEN 'left'
            ELSE 'stayed' END AS status,
       before.kpi_value AS old_value, after.kpi_value AS new_value,
       before.job_count AS old_count, after.job_count AS new_count,
       before.business_title AS old_title, after.business_title AS new_title
FROM before
FULL JOIN after ON before.kpi = after.kpi AND before.subject IS NOT DISTINCT FROM after.subject
