SELECT * EXCLUDE (change_type, posting_updated, process_date, changed_at)
FROM ${deciding_changes}
WHERE change_type <> 'withdraw'
UNION ALL BY NAME
SELECT DISTINCT *
FROM postings p
WHERE NOT EXISTS (
    FROM posting_updates u
    WHERE u.job_id = p.job_id AND u.posting_type IS NOT DISTINCT FROM p.posting_type
)
