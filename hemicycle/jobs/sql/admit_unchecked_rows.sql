-- Keys and references are lists of text, so that all tables can be judged together.
WITH candidates(row_id, table_name, fields, optional, keys, refs) AS MATERIALIZED (
    SELECT row_id, 'legislators', to_json(r), ['lis_id', 'url', 'address', 'phone'],
        [['id', r.id], ['bioguide_id', r.bioguide_id]], []
    FROM (SELECT row_id, legislators AS r FROM unchecked_rows) WHERE r IS NOT NULL
    UNION ALL
    SELECT row_id, 'bills', to_json(r), ['short_title', 'sponsor_id'],
        [[r.bill_id]], [['sponsor_id', 'legislators', 'bioguide_id', r.sponsor_id]]
    FROM (SELECT row_id, bills AS r FROM unchecked_rows) WHERE r IS NOT NULL
    UNION ALL
    SELECT row_id, 'amendments', to_json(r), ['bill_id', 'sponsor_id', 'purpose'],
        [[r.amendment_id]],
        [
            ['bill_id', 'bills', r.bill_id],
            ['sponsor_id', 'legislators', 'bioguide_id', r.sponsor_id]
        ]
    FROM (SELECT row_id, amendments AS r FROM unchecked_rows) WHERE r IS NOT NULL
    UNION ALL
    SELECT row_id, 'vote_meta', to_json(r), ['bill_id', 'nomination_title', 'amendment_id'],
        [[r.vote_id]], [['amendment_id', 'amendments', r.amendment_id]]
    FROM (SELECT row_id, vote_meta AS r FROM unchecked_rows) WHERE r IS NOT NULL
    UNION ALL
    SELECT row_id, 'ballots', to_json(r), ['bill_id'], [[r.vote_id, r.legislator_id]],
        [
            ['vote_id', 'vote_meta', r.vote_id],
            ['legislator_id', 'legislators', 'id', r.legislator_id]
        ]
    FROM (SELECT row_id, ballots AS r FROM unchecked_rows) WHERE r IS NOT NULL
    UNION ALL
    SELECT row_id, 'chamber_sessions', to_json(r), ['end_date'],
        [[r.congress, r.chamber, r.session::TEXT]], []
    FROM (SELECT row_id, chamber_sessions AS r FROM unchecked_rows) WHERE r IS NOT NULL
    UNION ALL
    SELECT row_id, 'site_meta', to_json(r), [], [[r.last_update::TEXT]], []
    FROM (SELECT row_id, site_meta AS r FROM unchecked_rows) WHERE r IS NOT NULL
), stored(table_name, key) AS MATERIALIZED (
    SELECT 'legislators', unnest([['id', id], ['bioguide_id', bioguide_id]]) FROM legislators
    UNION ALL SELECT 'bills', [bill_id] FROM bills
    UNION ALL SELECT 'amendments', [amendment_id] FROM amendments
    UNION ALL SELECT 'vote_meta', [vote_id] FROM vote_meta
    UNION ALL SELECT 'ballots', [vote_id, legislator_id] FROM ballots
    UNION ALL SELECT 'chamber_sessions', [congress, chamber, session::TEXT] FROM chamber_sessions
    UNION ALL SELECT 'site_meta', [last_update::TEXT] FROM site_meta
), offered AS MATERIALIZED (
    FROM (SELECT row_id, table_name, unnest(keys) AS key FROM candidates)
    WHERE list_count(key) = len(key)
), own_faults AS MATERIALIZED (
    SELECT row_id, table_name, 'null:' || field AS reason
    FROM (SELECT *, unnest(json_keys(fields)) AS field FROM candidates)
    WHERE (fields ->> field) IS NULL AND NOT list_contains(optional, field)
    UNION
    SELECT row_id, table_name, 'repeated_key' FROM offered
    QUALIFY count(*) OVER (PARTITION BY table_name, key) > 1
    UNION
    SELECT row_id, table_name, 'stored_key' FROM offered SEMI JOIN stored USING (table_name, key)
), unstored AS MATERIALIZED (
    SELECT child.row_id, child.table_name, ref[1] AS field,
        parent.row_id AS parent_id, parent.table_name AS parent_table
    FROM (SELECT row_id, table_name, unnest(refs) AS ref FROM candidates) AS child
    LEFT JOIN offered AS parent ON parent.table_name = ref[2] AND parent.key = ref[3:]
    ANTI JOIN stored ON stored.table_name = ref[2] AND stored.key = ref[3:]
    WHERE ref[-1] IS NOT NULL
), faults AS MATERIALIZED (
    -- Candidates that share a key are all refused, so one refused parent makes an orphan.
    WITH RECURSIVE found AS (
        SELECT *, NULL::BIGINT AS cause_id, NULL::TEXT AS cause_table FROM (
            FROM own_faults UNION
            SELECT row_id, table_name, 'orphan:' || field FROM unstored WHERE parent_id IS NULL
        )
        UNION
        SELECT child.row_id, child.table_name, 'orphan:' || field, parent_id, parent_table
        FROM unstored AS child
        JOIN found ON found.row_id = parent_id AND found.table_name = parent_table
    )
    FROM found
), roots AS (
    WITH RECURSIVE traced AS (
        SELECT row_id, table_name, row_id AS root FROM faults
        GROUP BY row_id, table_name HAVING count(cause_id) = 0
        UNION
        SELECT faults.row_id, faults.table_name, root
        FROM faults JOIN traced ON traced.row_id = cause_id AND traced.table_name = cause_table
    )
    SELECT row_id, table_name, min(root) AS root_row_id FROM traced GROUP BY ALL
), listed AS (
    SELECT row_id, table_name, string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
    FROM faults GROUP BY ALL
)
SELECT row_id, table_name, reasons IS NULL AS admitted, reasons, root_row_id
FROM candidates
LEFT JOIN listed USING (row_id, table_name) LEFT JOIN roots USING (row_id, table_name)
