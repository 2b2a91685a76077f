WITH delegations AS (
    SELECT vote_id, state, count(DISTINCT position) AS sides
    FROM ballots JOIN legislators ON id = legislator_id
    WHERE position IN ('Yea', 'Nay')
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, chamber, state,
    count(*) AS roll_calls, count(*) FILTER (sides = 2) AS splits,
    splits / roll_calls AS split_share
FROM delegations JOIN vote_meta USING (vote_id)
WHERE congress <> ''
GROUP BY congress, chamber, state
