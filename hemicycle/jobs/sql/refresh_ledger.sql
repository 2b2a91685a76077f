WITH legislators AS {{load_legislators}},
    bills AS {{load_bills}},
    amendments AS {{rebuilt_amendments}},
    chamber_sessions AS (FROM {{load_sessions}} WHERE EXISTS (FROM session_entries)),
    votes_read AS {{vote_verdicts}},
    accepted_votes AS (FROM votes_read WHERE reason IS NULL),
    counts(table_name, records_read, judged, accepted, row_count, placeholders) AS (
        SELECT 'legislators', count(*), count(*) FILTER (outcome <> 'left_before_2010'),
            count(*) FILTER (outcome = 'loaded'), (SELECT count(*) FROM legislators), 1
        FROM {{roster_verdicts}}
        UNION ALL
        SELECT 'chamber_sessions', (SELECT count(*) FROM session_entries),
            (SELECT count(*) FROM session_entries), count(*), count(*), 0
        FROM chamber_sessions
        UNION ALL
        SELECT 'bills', (SELECT count(*) FROM bill_files), count(*), count(*) - count(reason),
            (SELECT count(*) FROM bills), 0
        FROM {{bill_verdicts}}
        UNION ALL
        SELECT 'amendments', (SELECT count(*) FROM amendment_files), count(*),
            count(*) - count(reason), (SELECT count(*) FROM amendments),
            (SELECT count(*) FROM amendments WHERE source_filename = 'na')
        FROM {{amendment_verdicts}}
        UNION ALL
        SELECT 'vote_meta', (SELECT count(*) FROM vote_files), count(*), count(*) - count(reason),
            (SELECT count(DISTINCT vote_id) FROM accepted_votes), 0
        FROM votes_read
        UNION ALL
        SELECT 'ballots',
            (SELECT coalesce(sum(len(json_extract(votes, '$.*[*]'))), 0) FROM accepted_votes),
            count(*),
            count(*) FILTER (
                chamber IN ('h', 's') AND legislator_id IN (SELECT id FROM legislators)
            ),
            (SELECT count(*) FROM {{downloaded_ballots}}), 0
        FROM {{listed_voters}} SEMI JOIN accepted_votes USING (source_filename)
    )
SELECT table_name, records_read::BIGINT AS records_read,
    (records_read - judged)::BIGINT AS filtered,
    judged - accepted AS refused, accepted - (row_count - placeholders) AS superseded,
    row_count - placeholders AS loaded, placeholders, row_count
FROM counts
