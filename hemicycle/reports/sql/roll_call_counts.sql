WITH roll_calls AS (
    SELECT *, coalesce(nullif(regexp_extract(vote_id, '-([0-9]+)\.', 1), ''), 'none') AS term
    FROM vote_meta
)
SELECT grouping(term, r.chamber, r.category)::INT AS summed_over,
    coalesce(term, 'ALL') AS congress,
    coalesce(r.chamber, 'ALL') AS chamber,
    coalesce(r.category, 'ALL') AS category,
    count(*) AS roll_calls, count(DISTINCT bill_id) AS bill_count, max(date) AS latest_date
FROM roll_calls r
GROUP BY CUBE (term, r.chamber, r.category)
HAVING count(*) > 0
