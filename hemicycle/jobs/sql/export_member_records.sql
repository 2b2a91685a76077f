SELECT legislator_id, strftime(date, '%Y-%m') AS vote_month, name, count(*) AS ballot_count,
    sha256(string_agg(vote_id || '=' || position, ',' ORDER BY date, vote_id)) AS digest
FROM ballots
JOIN vote_meta USING (vote_id)
LEFT JOIN legislators ON id = legislator_id
GROUP BY ALL
