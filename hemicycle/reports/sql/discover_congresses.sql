WITH files AS (
    SELECT *, if(path ~ '^\d+/bills/.*\.json$', 'bill', NULL) AS loader FROM bill_files
    UNION ALL
    SELECT *, if(path ~ '^\d+/amendments/[^/]+/[^/]+/data\.json$', 'amendment', NULL)
    FROM amendment_files
    UNION ALL
    SELECT *, if(path ~ '^\d+/votes/[^/]+/[^/]+/data\.json$', 'vote', NULL) FROM vote_files
)
SELECT split_part(path, '/', 1) AS congress,
    count(*) FILTER (loader = 'bill') AS bill_count,
    count(*) FILTER (loader = 'amendment') AS amendment_count,
    count(*) FILTER (loader = 'vote') AS vote_count,
    count(*) FILTER (loader IS NULL) AS ignored_count,
    sum(strlen(body))::BIGINT AS total_bytes,
    max(modified_at) AS newest_at
FROM files
WHERE path ~ '^\d+/.*$'
GROUP BY ALL
