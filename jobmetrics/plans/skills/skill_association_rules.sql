WITH members AS MATERIALIZED ${skill_memberships},
threshold AS (
    SELECT greatest(5, count(DISTINCT posting_no) / 1000) FROM members
),
premises AS (
    SELECT a.posting_no, a.skill AS skill_a, b.skill AS skill_b,
           count(*) OVER (PARTITION BY a.skill, b.skill) AS premise_count
    FROM members a JOIN members b ON a.posting_no = b.posting_no AND a.skill < b.skill
    QUALIFY premise_count >= (FROM threshold)
)
SELECT skill_a, skill_b,
       skill AS suggested_skill,
       count(*) AS support_count,
       count(*) / premise_count AS confidence
FROM premises JOIN members USING (posting_no)
WHERE skill NOT IN (skill_a, skill_b)
GROUP BY skill_a, skill_b, skill, premise_count
HAVING support_count >= (FROM threshold) AND confidence >= 0.25
