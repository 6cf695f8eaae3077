SELECT job_id, posting_type, update_id, agency, business_title, job_category,
       salary_range_from, salary_range_to, post_until
FROM ${deciding_changes}
WHERE change_type <> 'withdraw'
