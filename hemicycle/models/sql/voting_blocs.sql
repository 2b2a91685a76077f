WITH RECURSIVE links AS (
    SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, member_a, member_b
    FROM {{ballot_pairs}}
    WHERE congress <> ''
    GROUP BY congress, member_a, member_b
    HAVING member_a = member_b OR (count(*) >= 10 AND count(*) FILTER (agree) >= 0.9 * count(*))
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.congress, r.member_a, l.member_b
    FROM reach r JOIN links l ON l.congress = r.congress AND l.member_a = r.member_b
)
SELECT congress, member_a AS legislator_id, min(member_b) AS bloc_id, count(*) AS bloc_size
FROM reach
GROUP BY ALL
