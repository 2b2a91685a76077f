SELECT 'bill' AS kind, bill_id AS missing_id, count(*) AS roll_calls,
    min(date) AS first_date, max(date) AS last_date
FROM vote_meta ANTI JOIN bills USING (bill_id)
WHERE bill_id IS NOT NULL
GROUP BY bill_id
UNION ALL
SELECT 'amendment', amendment_id, count(*), min(date), max(date)
FROM vote_meta ANTI JOIN (FROM amendments WHERE source_filename <> 'na') USING (amendment_id)
WHERE amendment_id IS NOT NULL
GROUP BY amendment_id
