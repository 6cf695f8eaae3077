WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY skill) AS share
    FROM (SELECT unnest([skill_a, skill_b]) AS skill, unnest([skill_b, skill_a]) AS neighbor,
                 pair_count
          FROM ${skill_pairs})
),
scores (step, skill, link_count, even_share, centrality) AS (
    SELECT 0, skill, count(*), 1 / count(*) OVER (), 1 / count(*) OVER () FROM arcs GROUP BY skill
    UNION ALL
    SELECT step + 1, neighbor, count(*), even_share,
           0.15 * even_share + 0.85 * sum(centrality * share)
    FROM scores JOIN arcs USING (skill)
    WHERE step < 20
    GROUP BY step, neighbor, even_share
)
SELECT skill, link_count, centrality FROM scores WHERE step = 20
