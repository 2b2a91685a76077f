-- The result of reloading congress 119.
WITH vote_files AS (FROM vote_files WHERE path LIKE '119/%'),
    vote_meta AS (FROM vote_meta WHERE NOT contains(vote_id, '-119.')),
    ballots AS (FROM ballots WHERE NOT contains(vote_id, '-119.'))
SELECT vote_id, date, result, count(legislator_id) AS ballot_count
FROM {{load_roll_calls}}
LEFT JOIN {{load_ballots}} USING (vote_id)
GROUP BY ALL
