SELECT coalesce(try_cast(number AS INTEGER),
                list_position(['one', 'two', 'three', 'four', 'five',
                               'six', 'seven', 'eight', 'nine', 'ten'], number)) AS required_years,
       education_level,
       count(*) AS job_count,
       avg(avg_salary) AS mean_salary
FROM (
    SELECT *,
           regexp_extract(
               lower(minimum_qual_requirements),
               '(?:^|[^a-z0-9])(\d\d?|one|two|three|four|five|six|seven|eight|nine|ten) year',
               1) AS number
    FROM ${enrich_postings}
    WHERE salary_frequency = 'Annual'
)
GROUP BY ALL
