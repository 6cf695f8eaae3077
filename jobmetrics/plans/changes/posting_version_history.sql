SELECT update_id, job_id, posting_type,
       (count(*) FILTER (change_type <> 'withdraw') OVER listing)::INTEGER AS version_no,
       changed_at AS valid_from,
       lead(changed_at) OVER listing AS valid_to,
       lead(change_type) OVER listing AS ended_by,
       business_title, salary_range_from, salary_range_to
FROM ${listing_changes}
WINDOW listing AS (PARTITION BY job_id, posting_type ORDER BY changed_at, update_id)
QUALIFY change_type <> 'withdraw'
