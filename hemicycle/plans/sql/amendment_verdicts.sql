-- Every amendment file that is read, with its columns and the reason if it is refused.
SELECT
    (doc ->> 'amendment_id') AS amendment_id,
    (doc ->> '$.amends_bill.bill_id') AS bill_id,
    (doc ->> '$.sponsor.bioguide_id') AS sponsor_id,
    (doc ->> 'chamber') AS chamber,
    (doc ->> 'purpose') AS purpose,
    (doc ->> 'congress') AS congress,
    path AS source_filename,
    modified_at,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN json_type(doc, '$.sponsor') IS DISTINCT FROM 'OBJECT'
            OR json_type(doc, '$.amends_bill') IS DISTINCT FROM 'OBJECT' THEN 'bad_shape'
        WHEN amendment_id || chamber || congress IS NULL THEN 'missing_value'
        WHEN bill_id IS NOT NULL AND bill_id NOT IN (SELECT b.bill_id FROM bills b)
            THEN 'missing_parent'
        WHEN sponsor_id IS NOT NULL AND sponsor_id NOT IN (SELECT bioguide_id FROM legislators)
            THEN 'missing_parent'
    END AS reason
FROM {{json_files}}
WHERE source_table = 'amendment_files' AND path ~ '^[^/]+/amendments/[^/]+/[^/]+/data\.json$'
