SELECT job_category,
       row_number() OVER (PARTITION BY job_category ORDER BY count(*) DESC, skill)::INTEGER
           AS skill_rank,
       skill,
       count(*) AS posting_count,
       count(*) / in_category AS posting_share
FROM (
    SELECT job_category, in_category, unnest(skills) AS skill
    FROM (SELECT *, count(*) OVER (PARTITION BY job_category) AS in_category
          FROM ${postings_with_skills})
)
GROUP BY job_category, in_category, skill
QUALIFY skill_rank <= 10
