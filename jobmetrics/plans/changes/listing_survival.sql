WITH every_version AS MATERIALIZED (
    FROM ${listing_changes} UNION ALL BY NAME FROM postings WHERE job_id IS NOT NULL
),
versions AS MATERIALIZED (
    WITH postings AS (FROM every_version)
    SELECT *,
           change_type IS NOT DISTINCT FROM 'withdraw' AS withdraws,
           row_number() OVER (PARTITION BY job_id, posting_type
                              ORDER BY changed_at DESC, update_id DESC, first_day DESC,
                                       last_day DESC, agency DESC) AS age
    FROM ${checked_postings}
),
listings AS MATERIALIZED (
    SELECT first(agency ORDER BY withdraws, age) AS agency,
           coalesce(min(first_day) FILTER (NOT withdraws),
                    min(changed_at::DATE) FILTER (change_type = 'new')) AS appeared,
           first(last_day ORDER BY age) FILTER (NOT withdraws) AS expires,
           first(changed_at::DATE) FILTER (withdraws AND age = 1) AS withdrawn_on
    FROM versions
    GROUP BY job_id, posting_type
),
lifetimes AS MATERIALIZED (
    SELECT agency,
           coalesce((SELECT max(process_date)::DATE FROM posting_updates),
                    (SELECT max(appeared) FROM listings)) AS today,
           appeared, expires, withdrawn_on
    FROM listings
),
outcomes AS MATERIALIZED (
    SELECT agency,
           least(withdrawn_on, if(expires < today, expires, NULL)) AS ended_on,
           coalesce(ended_on = withdrawn_on, false) AS by_withdrawal,
           coalesce(ended_on, today) - appeared AS days,
           if(days < 0, 0, days // 7)::INTEGER AS week_no
    FROM lifetimes
),
steps AS (
    SELECT agency,
           week_no,
           (SELECT count(*) FROM outcomes other
            WHERE other.agency IS NOT DISTINCT FROM own.agency
              AND (other.week_no >= own.week_no
                   OR other.week_no IS NULL AND own.week_no IS NULL)) AS at_risk,
           count(*) FILTER (by_withdrawal) AS withdrawn,
           count(ended_on) FILTER (NOT by_withdrawal) AS expired
    FROM outcomes own
    WHERE ended_on IS NOT NULL OR week_no IS NULL
    GROUP BY agency, week_no
)
SELECT *,
       if(week_no IS NULL, NULL, product(1 - (withdrawn + expired) / at_risk)
                                     OVER (PARTITION BY agency ORDER BY week_no)) AS share_listed
FROM steps
