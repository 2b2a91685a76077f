WITH paused AS (
    SELECT *, date - lag(date) OVER (PARTITION BY bill_id, chamber ORDER BY date) AS pause
    FROM vote_meta
    WHERE bill_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 60 MINUTES)
            OVER (PARTITION BY bill_id, chamber ORDER BY date) AS series
    FROM paused
)
SELECT bill_id, chamber, min(date) AS first_date, max(date) AS last_date, count(*) AS roll_calls,
    count(DISTINCT amendment_id) AS amendment_count
FROM numbered
GROUP BY bill_id, chamber, series
