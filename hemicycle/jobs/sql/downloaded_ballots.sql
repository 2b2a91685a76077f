-- The winning ballot per roll call and member among the accepted vote files.
SELECT vote_id, legislator_id, position, original_position, source_filename
FROM {{listed_voters}}
WHERE chamber IN ('h', 's')
    AND legislator_id IN (SELECT id FROM legislators)
    AND source_filename IN (SELECT source_filename FROM {{vote_verdicts}} WHERE reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY vote_id, legislator_id ORDER BY source_filename DESC, place DESC
) = 1
