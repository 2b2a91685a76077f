WITH flagged AS (
    SELECT *, (term_type, party) IS DISTINCT FROM lag((term_type, party)) OVER career AS is_new,
        row_number() OVER career AS place
    FROM {{roster_terms}}
    WINDOW career AS (PARTITION BY bioguide_id ORDER BY first_day, last_day, term_type, party)
), numbered AS (
    SELECT *,
        (sum(is_new::INT) OVER (PARTITION BY bioguide_id ORDER BY place))::INT AS period_number
    FROM flagged
)
SELECT bioguide_id, period_number, term_type, party,
    min(first_day) AS start_date, max(last_day) AS end_date, count(*) AS term_count
FROM numbered
GROUP BY ALL
