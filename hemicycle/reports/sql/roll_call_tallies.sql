SELECT vote_id,
    count(*) FILTER (position = 'Yea') AS yea,
    count(*) FILTER (position = 'Nay') AS nay,
    count(*) FILTER (position = 'Present') AS present,
    count(*) FILTER (position = 'Not Voting') AS not_voting,
    count(*) FILTER (position NOT IN ('Yea', 'Nay', 'Present', 'Not Voting')) AS other,
    yea - nay AS margin,
    yea / nullif(yea + nay, 0) AS yea_share
FROM vote_meta LEFT JOIN ballots USING (vote_id)
GROUP BY vote_id
