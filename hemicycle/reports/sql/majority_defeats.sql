WITH leanings AS (
    SELECT vote_id, party, sum(CASE position WHEN 'Yea' THEN 1 WHEN 'Nay' THEN -1 END) AS lead
    FROM ballots JOIN legislators ON id = legislator_id
    GROUP BY ALL
), outcomes AS (
    SELECT *, regexp_matches(result, 'Passed|Agreed to|Confirmed') AS carried FROM vote_meta
)
SELECT congress, s.chamber, session, s.party, count(v.vote_id) AS roll_calls,
    count(*) FILTER (carried AND lead < 0) AS overruled,
    count(*) FILTER (NOT carried AND lead > 0) AS blocked
FROM chamber_sessions s
LEFT JOIN outcomes v ON v.chamber = s.chamber
    AND date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
LEFT JOIN leanings l ON l.vote_id = v.vote_id AND l.party = s.party
GROUP BY ALL
