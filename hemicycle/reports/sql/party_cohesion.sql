WITH scored AS (
    SELECT vote_id, caucus, abs(sum(if(position = 'Yea', 1, -1))) / count(*) AS score
    FROM ballots JOIN legislators ON id = legislator_id
    WHERE position IN ('Yea', 'Nay')
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT chamber, strftime(date, '%Y-%m') AS vote_month, caucus, count(*) AS roll_calls,
    count(*) FILTER (score = 1) AS unanimous, avg(score) AS cohesion
FROM scored JOIN vote_meta USING (vote_id)
GROUP BY ALL
