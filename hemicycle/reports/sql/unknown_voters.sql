WITH strangers AS (
    SELECT legislator_id AS voter_id, count(*) AS mentions,
        count(DISTINCT source_filename) AS file_count
    FROM {{listed_voters}}
    WHERE legislator_id IS NOT NULL AND legislator_id NOT IN (SELECT id FROM legislators)
    GROUP BY ALL
)
SELECT *, (SELECT min(id) FROM legislators WHERE voter_id IN (bioguide_id, lis_id)) AS known_as
FROM strangers
