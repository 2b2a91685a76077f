WITH legislators AS {{load_legislators}},
    bills AS {{load_bills}},
    amendments AS {{rebuilt_amendments}},
    verdicts(table_name, path, record_key, reason) AS (
        SELECT 'bills', source_filename, bill_id, reason FROM {{bill_verdicts}}
        UNION ALL
        SELECT 'amendments', source_filename, amendment_id, reason FROM {{amendment_verdicts}}
        UNION ALL
        SELECT 'vote_meta', source_filename, vote_id, reason FROM {{vote_verdicts}}
    )
SELECT * FROM verdicts WHERE reason IS NOT NULL
