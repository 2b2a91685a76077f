-- Every file with its JSON object, if it holds one, and that document's own time in UTC.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (
        SELECT 'bill_files' AS source_table, * FROM bill_files
        UNION ALL SELECT 'amendment_files', * FROM amendment_files
        UNION ALL SELECT 'vote_files', * FROM vote_files
    )
), timed AS (
    SELECT *, doc ->> if(source_table = 'bill_files', 'status_at', 'date') AS written FROM parsed
)
SELECT source_table, path, body, modified_at, doc,
    CASE
        WHEN written ~ '^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?$'
            THEN try_cast(written AS TIMESTAMP)
        WHEN written ~ '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
            THEN make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ)))
    END AS utc_time
FROM timed
