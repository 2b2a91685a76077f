WITH counted AS (
    SELECT vote_id, regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, chamber,
        count(legislator_id) AS ballot_count
    FROM vote_meta LEFT JOIN ballots USING (vote_id)
    WHERE congress <> ''
    GROUP BY ALL
)
SELECT *, quantile_disc(ballot_count, 0.5) OVER (PARTITION BY congress, chamber) AS usual_count
FROM counted
QUALIFY ballot_count = 0 OR ballot_count < 0.9 * usual_count
