WITH numbered AS (
    SELECT legislator_id, vote_id, date, position,
        count(*) FILTER (position <> 'Not Voting')
            OVER (PARTITION BY legislator_id ORDER BY date, vote_id) AS attended
    FROM ballots JOIN vote_meta USING (vote_id)
)
SELECT legislator_id,
    first(vote_id ORDER BY date, vote_id) AS first_vote_id,
    last(vote_id ORDER BY date, vote_id) AS last_vote_id,
    min(date) AS first_date, max(date) AS last_date, count(*) AS missed
FROM numbered
WHERE position = 'Not Voting'
GROUP BY legislator_id, attended
HAVING missed >= 3
