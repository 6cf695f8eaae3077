SELECT CASE WHEN work_location IS NULL THEN 'unknown'
            WHEN named[1] IS NULL THEN 'unmatched'
            WHEN named[1] IN ('new york', 'nyc', 'ny ny', 'ny, ny') THEN 'city'
            ELSE named[1]
       END AS area,
       count(*) AS job_count,
       avg(avg_salary) AS mean_salary
FROM (
    SELECT *,
           [place
            FOR place IN ['manhattan', 'bronx', 'brooklyn', 'queens', 'staten island',
                          'new york', 'nyc', 'ny ny', 'ny, ny']
            IF contains(marked, '<' || replace(replace(place, ', ', '>,_<'), ' ', '>_<') || '>')]
               AS named
    FROM (
        -- Words are put in angle brackets and spaces become underscores: <ny>,_<ny>
        SELECT *, replace(regexp_replace(lower(work_location), '[\pL\p{Nd}_]+', '<\0>', 'g'),
                          ' ', '_') AS marked
        FROM ${enrich_postings}
    )
)
GROUP BY ALL
