SELECT update_id, job_id, posting_type, agency,
       lag(new_salary) OVER (PARTITION BY job_id, posting_type ORDER BY changed_at, update_id)
           AS old_salary,
       new_salary,
       if(new_salary > old_salary, 'raise', 'cut') AS direction
FROM (SELECT *, (salary_range_from + salary_range_to) / 2 AS new_salary FROM ${listing_changes})
WHERE change_type <> 'withdraw'
  AND isfinite(salary_range_from) AND isfinite(salary_range_to)
  AND salary_range_from <= salary_range_to
QUALIFY new_salary <> old_salary
