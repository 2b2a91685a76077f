-- Every bill file that is read, with the columns of bills and the reason if it is refused.
WITH checked AS (
    SELECT
        (doc ->> 'bill_id') AS bill_id,
        (doc ->> 'bill_type') AS bill_type,
        (doc ->> 'number') AS bill_number,
        (doc ->> 'official_title') AS title,
        (doc ->> 'short_title') AS short_title,
        (doc ->> '$.sponsor.bioguide_id') AS sponsor_id,
        (doc ->> 'status') AS status,
        utc_time AS status_at,
        (doc ->> 'congress') AS congress,
        path AS source_filename,
        CASE
            WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(doc, '$.sponsor') IS DISTINCT FROM 'OBJECT' THEN 'bad_shape'
            WHEN bill_id || bill_type || bill_number || title || status || congress IS NULL
                OR status_at IS NULL THEN 'missing_value'
            WHEN sponsor_id IS NOT NULL AND sponsor_id NOT IN (SELECT bioguide_id FROM legislators)
                THEN 'missing_parent'
        END AS fault
    FROM {{json_files}}
    WHERE source_table = 'bill_files' AND path ~ '^\d+/bills/.*\.json$'
)
SELECT * EXCLUDE (fault),
    coalesce(fault, if(count(*) OVER (PARTITION BY fault, bill_id) > 1, 'duplicate_key', NULL))
        AS reason
FROM checked
