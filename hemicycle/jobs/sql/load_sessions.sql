WITH parsed AS (
    SELECT congress, chamber, session, party, end_date IS NULL AS is_open,
        if(
            regexp_matches(COLUMNS('_date$'), 'T.*[Z+-]'),
            make_timestamp(epoch_us(try_cast(COLUMNS('_date$') AS TIMESTAMPTZ))),
            try_cast(COLUMNS('_date$') AS TIMESTAMP)
        )
    FROM session_entries
)
SELECT * EXCLUDE (is_open)
FROM parsed
WHERE congress || chamber || session || party || start_date IS NOT NULL
    AND (is_open OR end_date IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY congress, chamber, session) = 1
UNION ALL BY NAME
SELECT * FROM chamber_sessions WHERE NOT EXISTS (FROM session_entries)
