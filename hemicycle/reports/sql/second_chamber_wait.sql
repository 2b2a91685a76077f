WITH passages AS (
    SELECT *, regexp_matches(result, 'Passed|Agreed to|Confirmed') AS carried
    FROM vote_meta
    WHERE bill_id IS NOT NULL AND category IN ('passage', 'passage-suspension')
)
SELECT p.vote_id, p.bill_id, p.chamber, n.vote_id AS next_vote_id, n.result AS next_result,
    (epoch_us(n.date) - epoch_us(p.date)) // 1000000 AS wait_seconds
FROM passages p
LEFT JOIN passages n ON n.bill_id = p.bill_id AND n.chamber <> p.chamber AND n.date > p.date
WHERE p.carried
QUALIFY row_number() OVER (PARTITION BY p.vote_id ORDER BY n.date, n.vote_id) = 1
