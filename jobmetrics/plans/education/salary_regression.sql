-- Rank is regressed on time first; its residual then has the same slope as in the joint fit.
WITH points AS (
    SELECT avg_salary AS pay, edu_rank,
           (posting_date - min(posting_date) OVER ()) / 365.25 AS years
    FROM ${enrich_postings}
    WHERE salary_frequency = 'Annual' AND edu_rank > 0
),
detrended AS (
    SELECT *, edu_rank - regr_slope(edu_rank, years) OVER () * years AS rank_apart FROM points
    QUALIFY max(years) OVER () > 0
),
rank_effect AS (
    SELECT regr_slope(pay, rank_apart) AS slope FROM detrended HAVING var_pop(rank_apart) > 1e-12
),
rest AS (
    SELECT *, pay - slope * edu_rank AS left_over FROM points LEFT JOIN rank_effect ON true
)
SELECT count(*) AS job_count,
       regr_intercept(left_over, years) AS intercept,
       any_value(slope) AS per_edu_rank,
       regr_slope(left_over, years) AS per_year,
       if(min(pay) < max(pay),
          1 - var_pop(left_over) * (1 - regr_r2(left_over, years)) / var_pop(pay),
          NULL) AS r_squared
FROM rest
