SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, legislator_id, party,
    count(*) AS party_votes,
    count(*) FILTER ((position = 'Yea') = if(party = 'D', d_yea > d_nay, r_yea > r_nay))
        AS with_party,
    with_party / party_votes AS unity
FROM ballots JOIN {{party_line_votes}} USING (vote_id) JOIN legislators ON id = legislator_id
WHERE kind = 'party_line' AND position IN ('Yea', 'Nay') AND party IN ('D', 'R') AND congress <> ''
GROUP BY congress, legislator_id, party
