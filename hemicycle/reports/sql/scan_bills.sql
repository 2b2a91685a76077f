SELECT * REPLACE (if(reason IN ('missing_parent', 'duplicate_key'), NULL, reason) AS reason)
FROM {{bill_verdicts}}
