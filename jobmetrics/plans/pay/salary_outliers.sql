SELECT job_id, posting_type, job_category, salary_frequency, avg_salary, low_fence, high_fence,
       if(avg_salary < low_fence, 'low', 'high') AS side
FROM ${fenced_postings}
WHERE avg_salary < low_fence OR avg_salary > high_fence
