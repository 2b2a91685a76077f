WITH seats AS (
    SELECT m.vote_id, l.id AS legislator_id, bool_or(t.last_day > m.date::DATE) AS is_due
    FROM {{roster_terms}} t
    JOIN legislators l USING (bioguide_id)
    JOIN vote_meta m ON m.chamber = CASE t.term_type WHEN 'rep' THEN 'h' WHEN 'sen' THEN 's' END
        AND m.date::DATE BETWEEN t.first_day AND t.last_day
    GROUP BY ALL
), problems AS (
    SELECT vote_id, legislator_id, 'no_ballot' AS problem
    FROM seats ANTI JOIN ballots USING (vote_id, legislator_id) WHERE is_due
    UNION ALL
    SELECT vote_id, legislator_id, 'out_of_term'
    FROM ballots ANTI JOIN seats USING (vote_id, legislator_id)
    WHERE legislator_id IN (SELECT id FROM legislators)
)
SELECT vote_id, legislator_id, chamber, date, problem FROM problems JOIN vote_meta USING (vote_id)
