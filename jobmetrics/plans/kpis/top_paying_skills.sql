WITH mentions AS (
    SELECT unnest(mentions) AS skill, avg_salary
    FROM ${postings_with_skills}
    WHERE regexp_matches(
        lower(work_location),
        '(^|[^\pL\p{Nd}_])(manhattan|bronx|brooklyn|queens|staten island|new york|nyc|ny,? ny)'
            || '($|[^\pL\p{Nd}_])')
)
SELECT skill, round(avg(avg_salary)::DECIMAL(38, 8), 2)::DOUBLE AS skill_val
FROM mentions
GROUP BY ALL
ORDER BY skill_val DESC, skill
LIMIT 10
