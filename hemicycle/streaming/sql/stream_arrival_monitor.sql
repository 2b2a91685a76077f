SELECT modified_at::DATE AS arrival_day, count(*) AS file_count,
    count(*) FILTER (doc IS NULL) AS unreadable,
    count(*) FILTER (doc IS NOT NULL AND utc_time IS NULL) AS undated,
    count(*) FILTER (modified_at > utc_time + INTERVAL 24 HOURS) AS late,
    floor(max(epoch(modified_at - utc_time)))::BIGINT AS max_delay_seconds
FROM {{json_files}}
WHERE source_table = 'vote_files' AND path ~ '^\d+/votes/[^/]+/[^/]+/data\.json$'
GROUP BY ALL
