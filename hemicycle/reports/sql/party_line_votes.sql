SELECT vote_id,
    count(*) FILTER (party = 'D' AND position = 'Yea') AS d_yea,
    count(*) FILTER (party = 'D' AND position = 'Nay') AS d_nay,
    count(*) FILTER (party = 'R' AND position = 'Yea') AS r_yea,
    count(*) FILTER (party = 'R' AND position = 'Nay') AS r_nay,
    CASE sign(d_yea - d_nay) * sign(r_yea - r_nay)
        WHEN 0 THEN 'undecided' WHEN 1 THEN 'bipartisan' ELSE 'party_line'
    END AS kind
FROM ballots JOIN legislators ON id = legislator_id
WHERE position IN ('Yea', 'Nay') AND party IN ('D', 'R')
GROUP BY vote_id
