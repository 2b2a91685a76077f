WITH winners AS (SELECT * EXCLUDE (source_filename) FROM {{downloaded_ballots}})
SELECT * FROM winners
UNION ALL
SELECT vote_id, legislator_id, position, original_position
FROM ballots ANTI JOIN winners USING (vote_id, legislator_id)
