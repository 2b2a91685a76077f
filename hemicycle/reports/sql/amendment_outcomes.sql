WITH deciding AS (
    SELECT amendment_id, last(result ORDER BY date, vote_id) AS result FROM vote_meta GROUP BY ALL
)
SELECT a.congress, a.chamber,
    CASE
        WHEN a.source_filename = 'na' THEN 'placeholder'
        WHEN own.party = other.party THEN 'same_party'
        WHEN own.party <> other.party THEN 'other_party'
        ELSE 'unknown'
    END AS origin,
    count(*) AS offered, count(result) AS voted,
    count(*) FILTER (regexp_matches(result, 'Passed|Agreed to|Confirmed')) AS adopted
FROM amendments a
LEFT JOIN deciding USING (amendment_id)
LEFT JOIN bills b USING (bill_id)
LEFT JOIN legislators own ON own.bioguide_id = a.sponsor_id
LEFT JOIN legislators other ON other.bioguide_id = b.sponsor_id
GROUP BY ALL
