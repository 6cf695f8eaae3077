WITH versions AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY changed_at NULLS FIRST, update_id) AS version_no,
           * EXCLUDE (changed_at, change_type, posting_updated, process_date)
             REPLACE (if(salary_range_from = 0, 0, salary_range_from) AS salary_range_from,
                      if(salary_range_to = 0, 0, salary_range_to) AS salary_range_to)
    FROM (FROM ${listing_changes} WHERE change_type <> 'withdraw'
          UNION ALL BY NAME SELECT DISTINCT * FROM postings)
),
states AS MATERIALIZED (
    SELECT version_no,
           list(column_name ORDER BY column_name) AS names,
           list(text ORDER BY column_name) AS texts
    FROM (SELECT version_no,
                 COLUMNS(* EXCLUDE (version_no, update_id, job_id, posting_type))::VARCHAR
          FROM versions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (version_no))))
    GROUP BY version_no
),
updates AS MATERIALIZED (
    SELECT version_no, job_id, posting_type, agency,
           lag(version_no) OVER (PARTITION BY job_id, posting_type ORDER BY version_no) AS before
    FROM versions
    WHERE update_id IS NOT NULL
),
earlier AS (
    SELECT version_no, before FROM updates WHERE before IS NOT NULL
    UNION ALL
    SELECT updates.version_no, raw.version_no
    FROM updates JOIN versions raw
        ON raw.job_id = updates.job_id AND raw.posting_type IS NOT DISTINCT FROM updates.posting_type
    WHERE before IS NULL AND raw.update_id IS NULL
),
compared AS (
    SELECT earlier.version_no,
           [own.names[n] FOR n IN generate_series(1, len(own.names))
            IF own.texts[n] IS DISTINCT FROM other.texts[n]] AS changed
    FROM earlier
    JOIN states own USING (version_no)
    JOIN states other ON other.version_no = before
),
closest AS (
    SELECT DISTINCT ON (version_no) * FROM compared ORDER BY len(changed), changed
)
SELECT agency, outcome, column_name, count(*) AS update_count
FROM (SELECT agency,
             CASE WHEN changed IS NULL THEN 'no_earlier_version'
                  WHEN len(changed) > 0 THEN 'changed'
                  ELSE 'unchanged' END AS outcome,
             unnest(if(len(changed) > 0, changed, [NULL])) AS column_name
      FROM updates LEFT JOIN closest USING (version_no))
GROUP BY ALL
