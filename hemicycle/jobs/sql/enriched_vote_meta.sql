WITH credited AS (
    SELECT *,
        if(
            amendment_id IS NULL,
            category IN ('nomination', 'leadership', 'quorum', 'procedural')
                OR (category = 'cloture' AND nomination_title IS NOT NULL),
            sponsor_id IS NULL
        ) AS is_majority_business
    FROM {{sponsored_roll_calls}}
)
SELECT vote_number, vote_id, bill_id, v.chamber, date, result, category, nomination_title,
    amendment_id, source_filename, l.name AS sponsor_name,
    if(is_majority_business, s.party, l.party) AS sponsor_party
FROM credited v
LEFT JOIN legislators l ON l.bioguide_id = sponsor_id
LEFT JOIN chamber_sessions s ON s.chamber = v.chamber
    AND date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
