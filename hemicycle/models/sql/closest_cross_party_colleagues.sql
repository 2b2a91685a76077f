WITH pairs AS (
    SELECT member_a, member_b, count(*) AS shared, count(*) FILTER (agree) / shared AS agreement
    FROM {{ballot_pairs}}
    GROUP BY member_a, member_b
)
SELECT member_a AS legislator_id,
    (row_number() OVER (PARTITION BY member_a ORDER BY agreement DESC, shared DESC, member_b))::INT
        AS place,
    member_b AS colleague_id, shared, agreement
FROM pairs JOIN legislators a ON a.id = member_a JOIN legislators b ON b.id = member_b
WHERE a.party <> b.party AND shared >= 10
QUALIFY place <= 3
