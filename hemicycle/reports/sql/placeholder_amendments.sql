SELECT amendment_id, bill_id, 'P000000' AS sponsor_id, left(amendment_id, 1) AS chamber,
    '[PLACEHOLDER] Amendment datafile not yet downloaded.' AS purpose, congress,
    'na' AS source_filename
FROM {{find_missing_amendments}}
WHERE congress IS NOT NULL
    AND (bill_id IS NULL OR bill_id IN (SELECT bill_id FROM bills))
    AND amendment_id NOT IN (SELECT amendment_id FROM amendments a WHERE a.source_filename <> 'na')
