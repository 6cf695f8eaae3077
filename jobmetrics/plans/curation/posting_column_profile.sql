WITH cells AS (
    FROM (SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = '-0.0',
                    '0.0', COLUMNS(*)::VARCHAR)
          FROM postings)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT column_name,
       count(name) AS row_count,
       count(name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL)::INTEGER AS max_length
FROM (DESCRIBE postings) LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
