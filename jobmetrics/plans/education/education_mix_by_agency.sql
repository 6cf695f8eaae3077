SELECT agency,
       count(*) AS job_count,
       count(*) FILTER (education_level = 'PhD') AS phd,
       count(*) FILTER (education_level = 'Doctorate') AS doctorate,
       count(*) FILTER (education_level = 'Masters') AS masters,
       count(*) FILTER (education_level = 'Graduate') AS graduate,
       count(*) FILTER (education_level = 'Bachelors') AS bachelors,
       count(*) FILTER (education_level = 'Associates') AS associates,
       count(*) FILTER (education_level = 'Vocational') AS vocational,
       count(*) FILTER (education_level = 'HighSchool') AS high_school,
       count(*) FILTER (education_level = 'Other') AS other,
       avg(nullif(edu_rank, 0)) AS mean_edu_rank
FROM ${enrich_postings}
GROUP BY agency
