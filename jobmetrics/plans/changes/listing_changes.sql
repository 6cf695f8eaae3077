-- Each update once, with the time that orders it.
SELECT DISTINCT *, coalesce(posting_updated, process_date) AS changed_at FROM posting_updates
