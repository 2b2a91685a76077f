SELECT vote_id, legislator_id, position, original_position
FROM {{listed_voters}}
WHERE vote_id IS NOT NULL AND chamber IN ('h', 's')
    AND legislator_id IN (SELECT id FROM legislators)
QUALIFY row_number() OVER (
    PARTITION BY vote_id, legislator_id ORDER BY modified_at DESC, source_filename DESC, place DESC
) = 1
