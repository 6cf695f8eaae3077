-- The curated postings with their skill mentions and the set of their different skills.
SELECT *, list_distinct(mentions) AS skills
FROM (
    SELECT *,
           [entry
            FOR entry IN [regexp_replace(trim(piece, ' '), '[.()\[\]:‘’“”–—]', '', 'g')
                          FOR piece IN string_split_regex(lower(preferred_skills), '[,;/|]')]
            IF length(entry) > 1
               AND regexp_full_match(entry, '[a-z][^\n\r\x{85}\x{2028}\x{2029}]*(\r\n|(?s:.))?')
               AND entry NOT IN ('and', 'or', 'with', 'experience', 'years', 'year', 'skills',
                                 'knowledge', 'ability', 'including', 'etc', 'preferred',
                                 'required', 'strong', 'excellent', 'good', 'demonstrated',
                                 'responsibilities')] AS mentions
    FROM ${enrich_postings}
)
