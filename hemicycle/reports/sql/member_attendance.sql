WITH members AS (
    SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, chamber, legislator_id, name,
        count(*) AS ballot_count, count(*) FILTER (position = 'Not Voting') AS missed
    FROM ballots JOIN vote_meta USING (vote_id) LEFT JOIN legislators ON id = legislator_id
    WHERE congress <> ''
    GROUP BY ALL
)
SELECT *, missed / ballot_count AS missed_share,
    (rank() OVER (PARTITION BY congress, chamber ORDER BY missed_share DESC))::INT AS missed_rank
FROM members
