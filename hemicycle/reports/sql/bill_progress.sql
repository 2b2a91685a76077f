WITH stages AS (
    SELECT congress, bill_type, coalesce(party, 'unknown') AS sponsor_party,
        split_part(status, ':', 1) AS stage, count(*) AS bill_count,
        count(*) FILTER (bill_id IN (SELECT bill_id FROM vote_meta)) AS voted
    FROM bills LEFT JOIN legislators ON bioguide_id = sponsor_id
    GROUP BY ALL
)
SELECT *,
    bill_count / sum(bill_count) OVER (PARTITION BY congress, bill_type, sponsor_party)
        AS stage_share
FROM stages
