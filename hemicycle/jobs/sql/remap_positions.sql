WITH responses AS (
    SELECT vote_id, original_position, count(*) AS support,
        CASE
            WHEN original_position IN ('Yea', 'Aye', 'Johnson (LA)', 'Guilty') THEN 'Yea'
            WHEN original_position IN ('Nay', 'No', 'Jeffries', 'Not Guilty') THEN 'Nay'
            WHEN original_position IN ('Present', 'Emmer') THEN 'Present'
            WHEN original_position = 'Not Voting' THEN 'Not Voting'
        END AS settled
    FROM ballots GROUP BY ALL
), derived AS (
    SELECT vote_id, original_position,
        row_number() OVER (PARTITION BY vote_id, settled ORDER BY support DESC, original_position)
            AS place,
        coalesce(
            settled,
            if(category = 'leadership', ['Yea', 'Nay', 'Present'][least(place, 3)], NULL),
            original_position
        ) AS due
    FROM responses LEFT JOIN vote_meta USING (vote_id)
)
SELECT vote_id, original_position, due AS position, count(*) AS ballot_count,
    count(*) FILTER (ballots.position <> due) AS changed
FROM ballots JOIN derived USING (vote_id, original_position)
GROUP BY vote_id, original_position, due
