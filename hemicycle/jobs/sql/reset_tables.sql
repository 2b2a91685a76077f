SELECT 'legislators' AS relation_name, count(*) AS row_count FROM legislators
UNION ALL SELECT 'bills', count(*) FROM bills
UNION ALL SELECT 'amendments', count(*) FROM amendments
UNION ALL SELECT 'vote_meta', count(*) FROM vote_meta
UNION ALL SELECT 'ballots', count(*) FROM ballots
UNION ALL SELECT 'chamber_sessions', count(*) FROM chamber_sessions
