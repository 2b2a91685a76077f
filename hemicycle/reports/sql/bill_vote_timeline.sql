WITH steps AS (
    SELECT vote_id, bill_id, row_number() OVER course AS step,
        lag(vote_id) OVER course AS previous_vote_id,
        (epoch_us(date) - epoch_us(lag(date) OVER course)) // 1000000 AS wait_seconds,
        chamber <> lag(chamber) OVER course AS moved
    FROM vote_meta
    WHERE bill_id IS NOT NULL
    WINDOW course AS (PARTITION BY bill_id ORDER BY date, vote_id)
)
SELECT * EXCLUDE (moved),
    count(*) FILTER (moved) OVER (PARTITION BY bill_id ORDER BY step) AS chamber_moves
FROM steps
