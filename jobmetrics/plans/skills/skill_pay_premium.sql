SELECT skill,
       count(*) AS posting_count,
       avg(avg_salary) AS mean_salary,
       avg(usual_pay) AS expected_salary,
       avg(avg_salary) / nullif(avg(usual_pay), 0) AS pay_ratio
FROM (
    SELECT avg_salary, usual_pay, unnest(skills) AS skill
    FROM (SELECT *, avg(avg_salary) OVER (PARTITION BY job_category) AS usual_pay
          FROM ${postings_with_skills}
          WHERE salary_frequency = 'Annual')
)
GROUP BY skill
HAVING count(*) >= 10
