WITH voted AS (
    SELECT amendment_id, bill_id, congress,
        CASE WHEN amendment_id ~ '^[sh]amdt\d+-\d+$' THEN
            split_part(amendment_id, '-', 2) || '/amendments/' || left(amendment_id, 5) || '/'
                || split_part(amendment_id, '-', 1) || '/data.json'
        END AS path
    FROM {{resolved_votes}}
    WHERE amendment_id IS NOT NULL
    QUALIFY source_filename = max(source_filename) OVER (PARTITION BY amendment_id)
)
SELECT * FROM voted ANTI JOIN amendment_files USING (path)
