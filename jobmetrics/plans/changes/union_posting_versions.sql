SELECT job_id, posting_type, agency, business_title, salary_range_from, salary_range_to,
       posting_date, post_until, export_copies, update_count
FROM (
    SELECT * EXCLUDE (update_id),
           count(*) - count(update_id) AS export_copies,
           count(DISTINCT update_id) AS update_count
    FROM (
        FROM postings
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_type, posting_updated, process_date)
        FROM posting_updates
        WHERE change_type <> 'withdraw'
    )
    GROUP BY ALL
)
