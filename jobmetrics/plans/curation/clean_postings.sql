SELECT * EXCLUDE (copies, first_day, last_day, reason)
         REPLACE (first_day AS posting_date, last_day AS post_until)
FROM ${checked_postings}
WHERE reason IS NULL
