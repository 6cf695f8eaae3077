SELECT row_number() OVER (ORDER BY job_count DESC, job_category NULLS LAST)::INTEGER AS bar_no,
       job_category,
       job_count
FROM ${top_categories}
