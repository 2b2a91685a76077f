SELECT source_filename AS path, vote_id, legislator_id, original_position,
    CASE
        WHEN chamber NOT IN ('h', 's') THEN 'unknown_chamber'
        WHEN legislator_id IS NULL THEN 'missing_value'
        WHEN legislator_id NOT IN (SELECT id FROM legislators) THEN 'missing_parent'
    END AS reason
FROM {{listed_voters}}
SEMI JOIN (FROM {{vote_verdicts}} v WHERE v.reason IS NULL) USING (source_filename)
WHERE reason IS NOT NULL
