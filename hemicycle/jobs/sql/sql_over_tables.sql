SELECT s.congress, s.chamber, s.session, coalesce(l.party, 'unknown') AS member_party, b.position,
    count(*) AS ballot_count, count(DISTINCT b.legislator_id) AS members
FROM ballots b
JOIN vote_meta m USING (vote_id)
JOIN chamber_sessions s ON s.chamber = m.chamber
    AND m.date BETWEEN s.start_date AND coalesce(s.end_date, TIMESTAMP '9999-12-31')
LEFT JOIN legislators l ON l.id = b.legislator_id
GROUP BY ALL
