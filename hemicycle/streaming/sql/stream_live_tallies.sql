SELECT vote_id, chamber, result,
    count(*) FILTER (position = 'Yea') AS yea,
    count(*) FILTER (position = 'Nay') AS nay,
    count(*) FILTER (position NOT IN ('Yea', 'Nay')) AS other
FROM vote_meta FULL JOIN ballots USING (vote_id)
GROUP BY ALL
