WITH labeled AS (
    SELECT * EXCLUDE (asked),
           (salary_range_from + salary_range_to) / 2 AS avg_salary,
           CASE WHEN contains(asked, 'phd') THEN ('PhD', 6)
                WHEN contains(asked, 'doctorate') THEN ('Doctorate', 6)
                WHEN contains(asked, 'master') THEN ('Masters', 5)
                WHEN contains(asked, 'graduate') THEN ('Graduate', 5)
                WHEN contains(asked, 'bachelor') THEN ('Bachelors', 4)
                WHEN contains(asked, 'associate') THEN ('Associates', 2)
                WHEN contains(asked, 'vocational') THEN ('Vocational', 1)
                WHEN contains(asked, 'high school') THEN ('HighSchool', 1)
                ELSE ('Other', 0)
           END AS education
    FROM (SELECT *, lower(minimum_qual_requirements) AS asked FROM ${clean_postings})
)
SELECT * EXCLUDE (education), education[1] AS education_level, education[2] AS edu_rank
FROM labeled
