WITH readings AS (
    SELECT *,
           [('extra_digit_at_top', salary_range_from, salary_range_to / 10, true),
            ('extra_digit_at_both_ends', salary_range_from / 10, salary_range_to / 10,
             salary_range_from > high_fence),
            ('hourly_rate', salary_range_from * 2080, salary_range_to * 2080, is_annual),
            ('daily_rate', salary_range_from * 260, salary_range_to * 260, is_annual)] AS tried,
           [r FOR r IN tried
            IF r[4] AND r[2] <= r[3] AND (r[2] + r[3]) / 2 BETWEEN q1 AND q3] AS fit
    FROM (SELECT *, salary_frequency = 'Annual' AS is_annual FROM ${fenced_postings})
    WHERE avg_salary NOT BETWEEN low_fence AND high_fence
)
SELECT job_id, posting_type, agency, salary_range_from, salary_range_to,
       fit[1][1] AS likely_error, fit[1][2] AS proposed_from, fit[1][3] AS proposed_to
FROM readings
WHERE len(fit) > 0
