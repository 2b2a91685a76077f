SELECT b.bill_id, legislator_id, vote_id, date, position, count(*) OVER pair AS votes_cast
FROM ballots b JOIN vote_meta USING (vote_id)
WHERE b.bill_id IS NOT NULL AND position IN ('Yea', 'Nay')
WINDOW pair AS (PARTITION BY b.bill_id, legislator_id)
QUALIFY row_number() OVER (pair ORDER BY date DESC, vote_id DESC) = 1
