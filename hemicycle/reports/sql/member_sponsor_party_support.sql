WITH credited AS (
    SELECT DISTINCT vote_id, sponsor_party
    FROM {{enriched_vote_meta}} SEMI JOIN {{latest_vote_ids}} USING (vote_id)
    WHERE sponsor_party IS NOT NULL
)
SELECT legislator_id, sponsor_party, party AS member_party,
    count(*) FILTER (position = 'Yea') AS yea, count(*) FILTER (position = 'Nay') AS nay,
    count(*) - yea - nay AS other, yea / nullif(yea + nay, 0) AS support
FROM ballots JOIN credited USING (vote_id) LEFT JOIN legislators ON id = legislator_id
GROUP BY legislator_id, sponsor_party, party
