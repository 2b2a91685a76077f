SELECT 'before' AS stage, *, (SELECT count(*) FROM site_meta) AS refreshes FROM {{seen_by_readers}}
UNION ALL
SELECT unnest(['after', 'newcomer']), *, (SELECT count(*) + 1 FROM site_meta) FROM (
    WITH legislators AS {{load_legislators}},
        bills AS {{load_bills}},
        amendments AS {{rebuilt_amendments}},
        vote_meta AS {{rebuilt_roll_calls}},
        ballots AS {{downloaded_ballots}},
        chamber_sessions AS (FROM {{load_sessions}} WHERE EXISTS (FROM session_entries))
    FROM {{seen_by_readers}}
)
