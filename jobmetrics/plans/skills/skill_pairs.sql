WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY skill) AS skill_count FROM ${skill_memberships}
)
SELECT a.skill AS skill_a,
       b.skill AS skill_b,
       count(*) AS pair_count,
       count(*) * (SELECT count(DISTINCT posting_no) FROM members)
           / (a.skill_count * b.skill_count) AS lift,
       avg(a.avg_salary) AS mean_salary
FROM members a JOIN members b ON a.posting_no = b.posting_no AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.skill_count, b.skill_count
HAVING count(*) >= 5
