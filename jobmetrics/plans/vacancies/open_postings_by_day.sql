WITH spans AS (
    SELECT posting_date, number_of_positions,
           (post_until >= posting_date) IS TRUE AS has_end,
           greatest(posting_date, post_until) AS last_day
    FROM ${clean_postings}
),
calendar AS (
    SELECT unnest(generate_series(min(posting_date), max(posting_date), INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM spans
)
SELECT calendar_day,
       count(*) FILTER (posting_date = calendar_day) AS new_postings,
       count(*) FILTER (NOT has_end) AS new_without_end,
       count(*) FILTER (has_end) AS open_postings,
       coalesce(sum(number_of_positions) FILTER (has_end), 0)::BIGINT AS open_positions
FROM calendar LEFT JOIN spans ON calendar_day BETWEEN posting_date AND last_day
GROUP BY calendar_day
