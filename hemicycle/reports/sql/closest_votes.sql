SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, chamber,
    (row_number() OVER (
        PARTITION BY congress, chamber ORDER BY abs(margin), yea + nay DESC, vote_id
    ))::INT AS place,
    vote_id, yea, nay, not_voting, not_voting > abs(margin) AS absences_decisive
FROM vote_meta JOIN {{roll_call_tallies}} USING (vote_id)
WHERE yea > 0 AND nay > 0 AND congress <> ''
QUALIFY place <= 10
