WITH numbered AS (
    SELECT *, row_number() OVER () AS posting_no FROM ${clean_postings}
),
tried AS (
    SELECT *,
           contains(lower(CASE text_column
                              WHEN 'business_title' THEN business_title
                              WHEN 'job_description' THEN job_description
                              WHEN 'minimum_qual_requirements' THEN minimum_qual_requirements
                              WHEN 'preferred_skills' THEN preferred_skills
                          END), lower(keyword)) IS TRUE AS hit
    FROM numbered, keyword_rules
)
SELECT job_id, posting_type, business_title, rule_set,
       if(hit, rule_id, NULL) AS rule_id,
       if(hit, label, 'Other') AS label,
       if(hit, label_rank, 0) AS label_rank
FROM tried
QUALIFY row_number() OVER (PARTITION BY posting_no, rule_set
                           ORDER BY hit DESC, priority, tried.rule_id) = 1
