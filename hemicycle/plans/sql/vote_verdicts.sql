-- Every vote file that is read, with the reason if it is refused.
WITH parents AS (
    SELECT amendment_id AS parent FROM amendments
    UNION SELECT amendment_id FROM {{placeholder_amendments}}
)
SELECT v.* REPLACE (
    coalesce(reason, if(amendment_id IS NOT NULL AND parent IS NULL, 'missing_parent', NULL))
        AS reason
)
FROM {{resolved_votes}} v
LEFT JOIN parents ON parent = amendment_id
