SELECT agency,
       sum(copies)::BIGINT AS raw_rows,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (first_day IS NULL) AS bad_date_rows,
       count(*) FILTER (reason = 'bad_salary') AS bad_salary_rows,
       count(*) FILTER (reason = 'reversed_range') AS reversed_rows,
       count(*) FILTER (reason IS NULL) AS kept_rows,
       count(post_until) FILTER (reason IS NULL AND last_day IS NULL) AS lost_post_until
FROM ${checked_postings}
GROUP BY agency
