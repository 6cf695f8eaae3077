WITH compared AS (
    SELECT skills, posting_date >= max(posting_date) OVER () - INTERVAL 24 MONTH AS recent
    FROM ${postings_with_skills}
    QUALIFY posting_date >= max(posting_date) OVER () - INTERVAL 48 MONTH
),
counts AS (
    SELECT skill,
           count(*) FILTER (recent) AS recent_count,
           count(*) FILTER (NOT recent) AS earlier_count
    FROM (SELECT unnest(skills) AS skill, recent FROM compared)
    GROUP BY skill
)
SELECT *,
       recent_count / (SELECT nullif(count(*), 0) FROM compared WHERE recent) AS recent_share,
       earlier_count / (SELECT nullif(count(*), 0) FROM compared WHERE NOT recent) AS earlier_share
FROM counts
