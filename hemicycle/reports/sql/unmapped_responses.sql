SELECT original_position, count(*) AS ballot_count, count(DISTINCT vote_id) AS roll_calls,
    min(vote_id) AS example_vote_id
FROM ballots
WHERE position NOT IN ('Yea', 'Nay', 'Present', 'Not Voting')
GROUP BY ALL
