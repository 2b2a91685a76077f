WITH winners AS (
    SELECT vote_number, vote_id, bill_id, chamber, date, result, category, nomination_title,
        amendment_id, source_filename
    FROM {{resolved_votes}}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY vote_id ORDER BY modified_at DESC, source_filename DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM vote_meta ANTI JOIN winners USING (vote_id)
