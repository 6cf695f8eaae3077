SELECT job_id, posting_type, posting_date, unnest(mentions) AS skill
FROM ${postings_with_skills}
