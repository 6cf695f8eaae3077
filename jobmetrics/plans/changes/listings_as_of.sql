SELECT update_id, changed_at,
       * EXCLUDE (update_id, changed_at, change_type, posting_updated, process_date)
FROM ${listing_changes}
WHERE update_id IN (
    SELECT update_id
    FROM ${posting_version_history},
         (SELECT max(changed_at) - INTERVAL 365 DAY AS instant FROM ${listing_changes})
    WHERE valid_from <= instant AND (valid_to IS NULL OR instant < valid_to)
)
