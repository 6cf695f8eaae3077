-- The curated postings with the limits of plausible pay for their category and frequency.
SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM (
    SELECT posting.*, q1_salary AS q1, q3_salary AS q3
    FROM ${enrich_postings} posting
    JOIN ${category_salary_quartiles} band
        ON posting.job_category IS NOT DISTINCT FROM band.job_category
        AND posting.salary_frequency IS NOT DISTINCT FROM band.salary_frequency
)
