WITH curated AS (
    SELECT agency, avg_salary, date_trunc('month', posting_date)::DATE AS posted
    FROM ${enrich_postings}
),
calendar AS (
    SELECT agency,
           unnest(generate_series(min(posted), (SELECT max(posted) FROM curated),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM curated
    GROUP BY agency
)
SELECT c.agency, month_start,
       count(*) FILTER (posted = month_start) AS month_count,
       count(posted) AS window_count,
       avg(avg_salary) AS rolling_avg
FROM calendar c
LEFT JOIN curated p
  ON c.agency IS NOT DISTINCT FROM p.agency
 AND posted BETWEEN month_start - INTERVAL 23 MONTH AND month_start
GROUP BY ALL
