SELECT column_name,
       regexp_replace(regexp_replace(spelling, '\d', '9', 'g'), '\pL', 'A', 'g') AS shape,
       sum(copies)::BIGINT AS value_count,
       sum(if(parsed IS NULL, copies, 0))::BIGINT AS unreadable_count,
       min(spelling) AS example
FROM (
    SELECT unnest(['posting_date', 'post_until']) AS column_name,
           unnest([posting_date, post_until]) AS spelling,
           unnest([first_day, last_day]) AS parsed,
           copies
    FROM ${checked_postings}
)
WHERE spelling IS NOT NULL
GROUP BY ALL
