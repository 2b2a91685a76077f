WITH winners AS (
    SELECT * EXCLUDE (modified_at, reason)
    FROM {{amendment_verdicts}}
    WHERE reason IS NULL
    QUALIFY source_filename = max(source_filename) OVER (PARTITION BY amendment_id)
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM amendments ANTI JOIN winners USING (amendment_id)
