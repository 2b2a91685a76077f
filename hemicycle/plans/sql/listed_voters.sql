-- Every object in a response list of a vote file that is read.
WITH responses AS (
    SELECT vote_id, chamber, source_filename, modified_at,
        unnest(json_keys(votes)) AS original_position,
        unnest(json_extract(votes, '$.*')) AS voters,
        generate_subscripts(json_keys(votes), 1) AS place
    FROM {{resolved_votes}}
), entries AS (
    SELECT * EXCLUDE (voters), unnest(json_extract(voters, '$[*]')) AS voter FROM responses
)
SELECT * EXCLUDE (voter), (voter ->> 'id') AS legislator_id,
    CASE
        WHEN original_position IN ('Aye', 'Johnson (LA)') THEN 'Yea'
        WHEN original_position IN ('No', 'Jeffries') THEN 'Nay'
        WHEN original_position = 'Emmer' THEN 'Present'
        ELSE original_position
    END AS position
FROM entries
WHERE json_type(voter) = 'OBJECT'
