WITH terms AS (
    SELECT *, if(left(party, 1) IN ('D', 'R', 'I'), left(party, 1), '-') AS code
    FROM {{roster_terms}}
)
SELECT vote_id, sponsor_id, l.party AS stored_party, code AS party_on_day
FROM {{sponsored_roll_calls}}
LEFT JOIN legislators l ON l.bioguide_id = sponsor_id
LEFT JOIN terms t ON t.bioguide_id = sponsor_id AND date::DATE BETWEEN first_day AND last_day
WHERE sponsor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY first_day DESC, code, l.party) = 1
