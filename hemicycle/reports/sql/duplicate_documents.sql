SELECT source_table, (doc ->> replace(source_table, '_files', '_id')) AS record_key,
    count(*) AS file_count, count(DISTINCT body) AS version_count,
    min(path) AS first_path, max(path) AS last_path
FROM {{json_files}}
WHERE path LIKE '%.json' AND record_key IS NOT NULL
GROUP BY ALL
HAVING file_count > 1
