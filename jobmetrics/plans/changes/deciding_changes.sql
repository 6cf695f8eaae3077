-- The last update of each listing.
SELECT DISTINCT ON (job_id, posting_type) *
FROM ${listing_changes}
ORDER BY changed_at DESC, update_id DESC
