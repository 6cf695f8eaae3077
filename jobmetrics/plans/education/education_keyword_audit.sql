SELECT education_level,
       coalesce(named[1], 'Other') AS whole_word_level,
       coalesce(named[-1], 'Other') AS lowest_level,
       count(*) AS job_count
FROM (
    SELECT education_level,
           [rung[2]
            FOR rung IN [('phd', 'PhD'), ('doctorate', 'Doctorate'), ('master', 'Masters'),
                         ('graduate', 'Graduate'), ('bachelor', 'Bachelors'),
                         ('associate', 'Associates'), ('vocational', 'Vocational'),
                         ('high> <school', 'HighSchool')]
            IF contains(marked, '<' || rung[1] || '>') OR contains(marked, '<' || rung[1] || 's>')]
               AS named
    FROM (
        -- Words are put in angle brackets: <high> <school>
        SELECT education_level,
               regexp_replace(lower(minimum_qual_requirements), '[a-z]+', '<\0>', 'g') AS marked
        FROM ${enrich_postings}
    )
)
GROUP BY ALL
