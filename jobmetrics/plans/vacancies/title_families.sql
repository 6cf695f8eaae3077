WITH RECURSIVE uses AS MATERIALIZED (
    SELECT lower(trim(business_title, ' ')) AS title, nullif(title_code_no, '') AS code,
           count(*) AS job_count
    FROM ${clean_postings}
    WHERE title <> ''
    GROUP BY ALL
),
code_links AS (
    SELECT DISTINCT a.code AS via, b.code AS onward FROM uses a JOIN uses b USING (title)
),
reach (code, first_title) AS (
    SELECT code, min(title) FROM uses WHERE code IS NOT NULL GROUP BY code
    UNION
    SELECT onward, first_title FROM reach JOIN code_links ON via = code
),
named AS (
    SELECT title, sum(job_count)::BIGINT AS job_count, coalesce(min(first_title), title) AS family
    FROM uses
    LEFT JOIN (SELECT code, min(first_title) AS first_title FROM reach GROUP BY code) USING (code)
    GROUP BY title
)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size FROM named
