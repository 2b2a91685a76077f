WITH numbers AS (
    SELECT chamber, substr(vote_id, instr(vote_id, '-') + 1) AS period, vote_number,
        lag(vote_number, 1, 0) OVER (PARTITION BY chamber, period ORDER BY vote_number) AS earlier
    FROM vote_meta
    WHERE contains(vote_id, '-') AND vote_number >= 1
)
SELECT chamber, period, earlier + 1 AS first_missing, vote_number - 1 AS last_missing,
    (vote_number - earlier - 1)::BIGINT AS missing_count
FROM numbers
WHERE vote_number - earlier > 1
