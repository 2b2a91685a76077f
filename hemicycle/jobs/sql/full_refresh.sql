WITH legislators AS {{load_legislators}},
    bills AS {{load_bills}},
    amendments AS {{rebuilt_amendments}},
    vote_meta AS {{rebuilt_roll_calls}},
    chamber_sessions AS (FROM {{load_sessions}} WHERE EXISTS (FROM session_entries))
FROM {{enriched_vote_meta}}
