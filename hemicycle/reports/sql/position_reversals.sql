SELECT legislator_id, vote_id, v.bill_id, lag(vote_id) OVER stands AS previous_vote_id, position
FROM ballots JOIN vote_meta v USING (vote_id)
WHERE position IN ('Yea', 'Nay') AND v.bill_id IS NOT NULL
    AND category IN ('passage', 'passage-suspension')
WINDOW stands AS (PARTITION BY legislator_id, v.bill_id ORDER BY date, vote_id)
QUALIFY position <> lag(position) OVER stands
