-- Each distinct raw posting with its number of copies, its parsed dates and the rule it breaks.
WITH counted AS (
    SELECT *, count(*) AS copies FROM postings GROUP BY ALL
),
parsed AS (
    SELECT *,
           [try_cast(nullif(p.y, '0000') || coalesce(nullif(p.m, ''), '-1')
                                         || coalesce(nullif(p.d, ''), '-1') AS DATE)
            FOR p IN [regexp_extract(t, '(?s)^\s*(\d{4})(?:(-\d\d?)(?:(-\d\d?)(?:[T ].*)?)?)?\s*$',
                                     ['y', 'm', 'd'])
                      FOR t IN [posting_date, post_until]]] AS dates
    FROM counted
)
SELECT * EXCLUDE (dates),
       dates[1] AS first_day,
       dates[2] AS last_day,
       CASE WHEN posting_date IS NULL THEN 'missing_date'
            WHEN dates[1] IS NULL THEN 'unreadable_date'
            WHEN (isfinite(salary_range_from) AND isfinite(salary_range_to)) IS NOT TRUE
                THEN 'bad_salary'
            WHEN salary_range_to < salary_range_from THEN 'reversed_range'
       END AS reason
FROM parsed
