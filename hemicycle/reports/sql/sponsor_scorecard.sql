WITH sponsored AS (
    SELECT sponsor_id, regexp_matches(result, 'Passed|Agreed to|Confirmed') AS won
    FROM {{sponsored_roll_calls}}
)
SELECT bioguide_id, name, party,
    (SELECT count(*) FROM bills WHERE sponsor_id = bioguide_id) AS bill_count,
    (SELECT count(*) FROM bills WHERE sponsor_id = bioguide_id AND status LIKE 'ENACTED%')
        AS enacted,
    (SELECT count(*) FROM amendments WHERE sponsor_id = bioguide_id) AS amendment_count,
    (SELECT count(*) FROM sponsored WHERE sponsor_id = bioguide_id) AS roll_calls,
    (SELECT count(*) FROM sponsored WHERE sponsor_id = bioguide_id AND won) AS carried
FROM legislators
