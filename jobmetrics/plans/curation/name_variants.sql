WITH names AS (
    SELECT column_name, name, count(*) AS job_count
    FROM (SELECT unnest(['agency', 'job_category']) AS column_name,
                 unnest([agency, job_category]) AS name
          FROM ${clean_postings})
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT *, first(name) OVER alike AS usual_name, first(job_count) OVER alike AS usual_count
FROM names
WINDOW alike AS (
    PARTITION BY column_name, trim(regexp_replace(lower(name), '[\s\v\p{Z}]+', ' ', 'g'), ' ')
    ORDER BY job_count DESC, name
)
QUALIFY name <> usual_name
