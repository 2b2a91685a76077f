SELECT vote_id, v.chamber, date, count(party) AS session_count,
    string_agg(DISTINCT party, ',' ORDER BY party) AS parties
FROM vote_meta v
LEFT JOIN chamber_sessions s ON s.chamber = v.chamber
    AND date BETWEEN start_date AND coalesce(end_date, TIMESTAMP '9999-12-31')
GROUP BY ALL
HAVING session_count <> 1
