WITH curated AS ${enrich_postings}
SELECT agency, round(avg(avg_salary)::DECIMAL(38, 8), 2)::DOUBLE AS rolling_avg
FROM curated
WHERE posting_date >= (SELECT max(posting_date) - INTERVAL 24 MONTH FROM curated)
GROUP BY ALL
