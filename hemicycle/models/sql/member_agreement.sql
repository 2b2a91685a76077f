SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, member_a, member_b,
    count(*) AS shared, count(*) FILTER (agree) AS agreed, agreed / shared AS agreement
FROM {{ballot_pairs}}
WHERE member_a < member_b AND congress <> ''
GROUP BY congress, member_a, member_b
