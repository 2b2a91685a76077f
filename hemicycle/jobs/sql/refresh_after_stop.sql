WITH legislators AS {{load_legislators}},
    bills AS {{load_bills}},
    amendments AS {{rebuilt_amendments}},
    vote_meta AS {{rebuilt_roll_calls}},
    chamber_sessions AS (FROM {{load_sessions}} WHERE EXISTS (FROM session_entries))
SELECT 'legislators' AS relation_name, count(*) AS row_count FROM legislators
UNION ALL SELECT 'bills', count(*) FROM bills
UNION ALL SELECT 'amendments', count(*) FROM amendments
UNION ALL SELECT 'vote_meta', count(*) FROM vote_meta
UNION ALL SELECT 'ballots', count(*) FROM {{downloaded_ballots}}
UNION ALL SELECT 'chamber_sessions', count(*) FROM chamber_sessions
UNION ALL SELECT 'site_meta', count(*) + 1 FROM site_meta
UNION ALL SELECT 'latest_vote_ids', count(*) FROM {{latest_vote_ids}}
UNION ALL SELECT 'enriched_vote_meta', count(*) FROM {{enriched_vote_meta}}
