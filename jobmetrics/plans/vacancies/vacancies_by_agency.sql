WITH vacancies AS (
    SELECT agency,
           count(*) AS listings,
           count(*) FILTER (posting_type = 'Internal') > 0 AS is_internal,
           count(*) FILTER (posting_type = 'External') > 0 AS is_external,
           coalesce(max(number_of_positions), 0) AS positions
    FROM (SELECT *, row_number() OVER () AS posting_no FROM ${clean_postings})
    GROUP BY agency, job_id, if(job_id IS NULL, posting_no, 0)
)
SELECT agency,
       sum(listings)::BIGINT AS listing_count,
       count(*) AS vacancy_count,
       count(*) FILTER (is_internal AND NOT is_external) AS internal_only,
       count(*) FILTER (is_external AND NOT is_internal) AS external_only,
       count(*) FILTER (is_internal AND is_external) AS both_types,
       sum(positions)::BIGINT AS position_count
FROM vacancies
GROUP BY agency
