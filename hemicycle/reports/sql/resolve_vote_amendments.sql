SELECT source_filename AS path, vote_id, amendment_type, amendment_id
FROM {{resolved_votes}}
WHERE amendment_type IS NOT NULL
