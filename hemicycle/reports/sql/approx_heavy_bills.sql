SELECT bill_id, count(*) AS ballots_estimate, (sum(count(*)) OVER ())::BIGINT AS total_ballots
FROM ballots
WHERE bill_id IS NOT NULL
GROUP BY bill_id
QUALIFY ballots_estimate >= 0.002 * total_ballots
