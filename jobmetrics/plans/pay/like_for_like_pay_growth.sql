WITH cells AS MATERIALIZED (
    SELECT job_category, agency, title_code_no, year(posting_date)::INTEGER AS posting_year,
           count(*) AS postings, avg(avg_salary) AS pay
    FROM ${enrich_postings}
    WHERE salary_frequency = 'Annual'
    GROUP BY ALL
)
SELECT now.job_category,
       now.posting_year,
       sum(now.postings)::BIGINT AS job_count,
       sum(if(before.pay IS NULL, 0, now.postings))::BIGINT AS matched_count,
       sum(now.postings * now.pay) FILTER (before.pay IS NOT NULL)
           / nullif(sum(now.postings * before.pay), 0) AS salary_ratio
FROM cells now
LEFT JOIN cells before
    ON before.job_category IS NOT DISTINCT FROM now.job_category
    AND before.agency = now.agency
    AND before.title_code_no = now.title_code_no
    AND before.posting_year = now.posting_year - 1
GROUP BY ALL
