SELECT * EXCLUDE (modified_at) REPLACE (nullif(reason, 'missing_parent') AS reason)
FROM {{amendment_verdicts}}
