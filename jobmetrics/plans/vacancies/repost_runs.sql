WITH jobs AS (
    SELECT agency, division_work_unit, lower(trim(business_title, ' ')) AS title, job_id,
           min(posting_date) AS posted
    FROM ${clean_postings}
    WHERE job_id IS NOT NULL AND agency IS NOT NULL
      AND division_work_unit IS NOT NULL AND business_title IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, posted - lag(posted) OVER (PARTITION BY agency, division_work_unit, title
                                         ORDER BY posted) AS gap
    FROM jobs
),
runs AS (
    SELECT *, count(*) FILTER (gap > 180) OVER (PARTITION BY agency, division_work_unit, title
                                                ORDER BY posted) AS run_no
    FROM gaps
)
SELECT agency, division_work_unit, title,
       min(posted) AS first_posted, max(posted) AS last_posted, count(*) AS times_posted
FROM runs
GROUP BY agency, division_work_unit, title, run_no
HAVING count(*) > 1
