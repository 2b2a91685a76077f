WITH votes AS (
    SELECT *, nullif(regexp_extract(vote_id, '-([0-9]+)\.', 1), '') AS congress FROM vote_meta
), waits AS (
    SELECT w.bill_id, w.chamber, p.congress, p.date AS since, n.date AS until
    FROM {{second_chamber_wait}} w JOIN votes p USING (vote_id)
    LEFT JOIN votes n ON n.vote_id = w.next_vote_id
    WHERE NOT regexp_matches(w.bill_id, '^[hs]res')
)
SELECT vote_id, v.chamber, date, count(DISTINCT w.bill_id) AS waiting_bills,
    min(since) AS waiting_since, first(w.bill_id ORDER BY since, w.bill_id) AS oldest_bill_id
FROM votes v
LEFT JOIN waits w ON w.congress = v.congress AND w.chamber <> v.chamber
    AND date BETWEEN since AND coalesce(until, 'infinity')
GROUP BY vote_id, v.chamber, date
