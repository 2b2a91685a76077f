WITH earlier AS {{keyed_rows}}, later AS (
    WITH new_bills AS {{load_bills}},
        bills AS (
            FROM new_bills UNION ALL BY NAME FROM bills ANTI JOIN new_bills USING (bill_id)
        ),
        amendments AS {{amendments_with_placeholders}},
        vote_meta AS {{load_roll_calls}},
        ballots AS {{load_ballots}}
    FROM {{keyed_rows}}
)
SELECT table_name,
    count(later.row_key) - count(earlier.row_key) AS inserted,
    count(earlier.row_key) FILTER (earlier.row_values IS DISTINCT FROM later.row_values) AS updated,
    count(earlier.row_key) - updated AS unchanged
FROM (VALUES ('bills'), ('amendments'), ('vote_meta'), ('ballots')) names(table_name)
LEFT JOIN later USING (table_name)
LEFT JOIN earlier USING (table_name, row_key)
GROUP BY table_name
