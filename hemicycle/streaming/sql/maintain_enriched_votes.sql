-- Each table expression hides the table of its name from those that follow it.
WITH states AS (
    SELECT 0 AS step, * FROM {{enriched_vote_meta}}
    UNION ALL FROM (
        WITH amendments AS {{load_amendments}}
        SELECT 1, * FROM {{enriched_vote_meta}}
        UNION ALL FROM (
            WITH new_bills AS {{load_bills}},
                bills AS (
                    FROM new_bills UNION ALL BY NAME FROM bills ANTI JOIN new_bills USING (bill_id)
                ),
                amendments AS {{amendments_with_placeholders}},
                vote_meta AS {{load_roll_calls}}
            SELECT 2, * FROM {{enriched_vote_meta}}
            UNION ALL FROM (
                WITH chamber_sessions AS {{load_sessions}}
                SELECT 3, * FROM {{enriched_vote_meta}}
                UNION ALL FROM (
                    WITH legislators AS {{load_legislators}} SELECT 4, * FROM {{enriched_vote_meta}}
                )
            )
        )
    )
), signed AS (
    SELECT *, 1 AS sign FROM states WHERE step > 0
    UNION ALL SELECT * REPLACE (step + 1 AS step), -1 FROM states WHERE step < 4
)
SELECT ['amendments', 'download', 'sessions', 'members'][step] AS stage, * EXCLUDE (step, sign),
    sum(sign)::BIGINT AS delta
FROM signed GROUP BY ALL HAVING sum(sign) <> 0
