WITH annual AS MATERIALIZED (
    SELECT row_number() OVER () AS posting_no,
           job_id, posting_type, agency, title_code_no, posting_date, avg_salary
    FROM ${enrich_postings}
    WHERE salary_frequency = 'Annual'
)
SELECT * EXCLUDE (posting_no)
FROM (
    SELECT p.*, count(peer.avg_salary) AS peer_count, avg(peer.avg_salary) AS peer_salary
    FROM annual p
    LEFT JOIN annual peer
      ON peer.title_code_no = p.title_code_no
     AND peer.agency <> p.agency
     AND peer.posting_date BETWEEN p.posting_date - 365 AND p.posting_date
    GROUP BY ALL
)
