WITH claims AS (
    SELECT (doc ->> 'vote_id') AS vote_id, path
    FROM {{json_files}}
    WHERE source_table = 'vote_files' AND path ~ '^\d+/votes/(.*/)?data\.json$'
)
SELECT vote_id, count(path) AS file_count,
    CASE
        WHEN file_count = 0 THEN 'no_file'
        WHEN NOT bool_or(path ~ '^\d+/votes/[^/]+/[^/]+/data\.json$') THEN 'misplaced'
        WHEN count(date) = 0 THEN 'not_stored'
        WHEN file_count > 1 THEN 'several_files'
    END AS finding
FROM claims FULL JOIN vote_meta USING (vote_id)
WHERE vote_id IS NOT NULL
GROUP BY vote_id
HAVING finding IS NOT NULL
