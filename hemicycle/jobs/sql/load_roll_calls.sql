WITH winners AS (
    SELECT vote_number, vote_id, bill_id, chamber, date, result, category, nomination_title,
        amendment_id, source_filename
    FROM {{vote_verdicts}}
    WHERE reason IS NULL
    QUALIFY source_filename = max(source_filename) OVER (PARTITION BY vote_id)
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM vote_meta ANTI JOIN winners USING (vote_id)
