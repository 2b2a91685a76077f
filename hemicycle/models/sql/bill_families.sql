WITH RECURSIVE titles AS (
    SELECT bill_id, kind,
        trim(regexp_replace(
            translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ \t-\r]+', ' ', 'g'
        ), ' ') AS normal
    FROM (
        SELECT bill_id, unnest([1, 2]) AS kind, unnest([title, short_title]) AS written FROM bills
    )
), stars AS (
    SELECT bill_id, min(bill_id) OVER (PARTITION BY kind, normal) AS centre
    FROM titles
    WHERE normal <> ''
), links(a, b) AS (
    SELECT bill_id, centre FROM stars UNION ALL SELECT centre, bill_id FROM stars
), reach(bill_id, origin) AS (
    SELECT bill_id, bill_id FROM bills
    UNION
    SELECT b, origin FROM reach JOIN links ON a = bill_id WHERE origin < b
), placed AS (
    SELECT bill_id, min(origin) AS family_id,
        (SELECT count(*) FROM vote_meta v WHERE v.bill_id = reach.bill_id) AS roll_calls
    FROM reach
    GROUP BY bill_id
)
SELECT bill_id, family_id, count(*) OVER family AS family_size,
    (sum(roll_calls) OVER family)::BIGINT AS family_roll_calls
FROM placed
WINDOW family AS (PARTITION BY family_id)
