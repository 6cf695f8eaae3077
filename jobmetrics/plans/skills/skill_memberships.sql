-- One row per posting and each of its different skills.
SELECT posting_no, avg_salary, unnest(skills) AS skill
FROM (SELECT *, row_number() OVER () AS posting_no FROM ${postings_with_skills})
