WITH fields AS (
    SELECT source_table, total,
        unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source_table) AS total
        FROM {{json_files}}
        WHERE path LIKE '%.json' AND doc IS NOT NULL
    )
)
SELECT source_table, field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS documents,
    count(*) / max(total) AS share
FROM fields
GROUP BY ALL
