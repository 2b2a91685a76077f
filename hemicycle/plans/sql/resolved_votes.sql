-- Every vote file that is read, with its amendment and its verdict before the parent check.
WITH files AS {{json_files}}
SELECT
    if((v.doc ->> 'number') ~ '^-?\d+$', try_cast(v.doc ->> 'number' AS INT), NULL) AS vote_number,
    (v.doc ->> 'vote_id') AS vote_id,
    (v.doc ->> '$.bill.type') || (v.doc ->> '$.bill.number') || '-'
        || (v.doc ->> '$.bill.congress') AS bill_id,
    (v.doc ->> 'chamber') AS chamber,
    v.utc_time AS date,
    (v.doc ->> 'result_text') AS result,
    regexp_replace(v.doc ->> 'category', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category,
    (v.doc ->> '$.nomination.title') AS nomination_title,
    (v.doc ->> 'congress') AS congress,
    (v.doc ->> '$.amendment.type') AS amendment_type,
    (v.doc ->> '$.amendment.number') AS amendment_number,
    CASE
        WHEN amendment_type IN ('s', 'h')
            THEN amendment_type || 'amdt' || amendment_number || '-' || congress
        WHEN amendment_type = 'h-bill' AND amendment_number ~ '^0+$'
            THEN b.doc ->> '$.amendments[0].amendment_id'
        WHEN amendment_type = 'h-bill' AND amendment_number ~ '^\d{1,9}$'
            THEN b.doc ->> ('$.amendments[#-' || amendment_number || '].amendment_id')
    END AS amendment_id,
    v.path AS source_filename,
    v.modified_at,
    if(json_type(v.doc, '$.votes') = 'OBJECT', (v.doc -> 'votes'), NULL) AS votes,
    CASE
        WHEN v.doc IS NULL THEN 'unreadable'
        WHEN votes IS NULL THEN 'bad_shape'
        WHEN vote_number IS NULL OR date IS NULL OR vote_id || chamber || result || category IS NULL
            THEN 'missing_value'
    END AS reason
FROM files v
LEFT JOIN files b ON b.source_table = 'bill_files'
    AND b.path = (v.doc ->> 'congress') || '/bills/' || (v.doc ->> '$.bill.type') || '/'
        || (v.doc ->> '$.bill.type') || (v.doc ->> '$.bill.number') || '/data.json'
WHERE v.source_table = 'vote_files' AND v.path ~ '^\d+/votes/[^/]+/[^/]+/data\.json$'
