WITH RECURSIVE pay AS MATERIALIZED (
    SELECT agency, title_code_no, ln(avg_salary) AS y
    FROM ${enrich_postings}
    WHERE salary_frequency = 'Annual' AND avg_salary > 0
      AND agency IS NOT NULL AND title_code_no IS NOT NULL
),
fitted (sweep, agency, job_count, effect) AS (
    SELECT 0, agency, count(*), 0::DOUBLE FROM pay GROUP BY agency
    UNION ALL
    SELECT sweep + 1, agency, count(*), avg(y - title_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY title_code_no) AS title_effect
        FROM pay JOIN fitted USING (agency)
        WHERE sweep < 10
    )
    GROUP BY sweep, agency
)
SELECT agency, job_count, exp(effect) AS pay_index FROM fitted WHERE sweep = 10
