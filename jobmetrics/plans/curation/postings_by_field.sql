WITH curated AS MATERIALIZED (
    SELECT *,
           nullif(trim(regexp_replace(lower(job_category), '[\s\v\p{Z}]+', ' ', 'g')), '') AS plain
    FROM ${enrich_postings}
),
names AS MATERIALIZED (
    SELECT DISTINCT ON (plain) plain AS name, job_category AS field
    FROM curated
    WHERE plain IS NOT NULL
    GROUP BY plain, job_category
    ORDER BY count(*) DESC, job_category
),
compounds AS (
    SELECT head.name || ' ' || tail.name AS plain,
           list_distinct(min_by([head.name, tail.name], length(head.name))) AS fields
    FROM names head, names tail
    GROUP BY ALL
)
SELECT field,
       count(*) AS job_count,
       count(*) FILTER (len(fields) > 1) AS shared_count,
       avg(avg_salary) AS mean_salary
FROM (SELECT *, unnest(coalesce(fields, [plain])) AS name
      FROM curated LEFT JOIN compounds USING (plain))
LEFT JOIN names USING (name)
GROUP BY field
