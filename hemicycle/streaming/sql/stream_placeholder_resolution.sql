WITH awaited AS (SELECT * FROM amendments WHERE source_filename = 'na'), resolved AS (
    SELECT * EXCLUDE (modified_at, reason), min(modified_at) OVER versions AS resolved_at
    FROM {{amendment_verdicts}} SEMI JOIN awaited USING (amendment_id)
    WHERE reason IS NULL
    WINDOW versions AS (PARTITION BY amendment_id)
    QUALIFY row_number() OVER (versions ORDER BY modified_at DESC, source_filename DESC) = 1
)
SELECT * FROM resolved
UNION ALL BY NAME
SELECT * FROM awaited ANTI JOIN resolved USING (amendment_id)
