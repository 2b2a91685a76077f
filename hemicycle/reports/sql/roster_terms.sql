-- The distinct terms with valid dates of everyone in the roster.
WITH terms AS (
    SELECT (doc ->> '$.id.bioguide') AS bioguide_id, unnest(json_extract(doc, '$.terms[*]')) AS term
    FROM (SELECT try_cast(body AS JSON) AS doc FROM roster)
)
SELECT DISTINCT bioguide_id,
    try_cast(term ->> 'start' AS DATE) AS first_day, try_cast(term ->> 'end' AS DATE) AS last_day,
    coalesce(term ->> 'type', 'unknown') AS term_type,
    coalesce(term ->> 'party', 'unknown') AS party
FROM terms
WHERE bioguide_id IS NOT NULL
    AND first_day::TEXT = (term ->> 'start') AND last_day::TEXT = (term ->> 'end')
