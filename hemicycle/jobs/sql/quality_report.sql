WITH congresses AS (
    SELECT DISTINCT split_part(path, '/', 1) AS n FROM {{json_files}} WHERE path ~ '^\d+/.*$'
), counts AS (
    SELECT n,
        (SELECT count(*) FROM vote_files WHERE path ~ ('^' || n || '/votes/(.*/)?data\.json$'))
            AS files,
        (SELECT count(*) FROM vote_meta WHERE contains(vote_id, '-' || n || '.')) AS roll_calls,
        (SELECT count(*) FROM chamber_sessions WHERE congress = n) AS sessions
    FROM congresses
)
SELECT 'vote_count' AS check_name, n AS congress, files AS expected, roll_calls AS actual,
    files = roll_calls AS passed
FROM counts
UNION ALL SELECT 'session_count', n, NULL, sessions, sessions IN (2, 4) FROM counts
UNION ALL SELECT 'roster_size', 'n/a', 535, count(*), count(*) >= 535 FROM legislators
