-- Every roster entry with the columns of legislators and its outcome.
WITH parsed AS (
    SELECT list_name, try_cast(body AS JSON) AS doc, (doc -> '$.terms[#-1]') AS term FROM roster
), people AS (
    SELECT list_name, term,
        (doc ->> '$.id.bioguide') AS bioguide_id,
        (doc ->> '$.id.lis') AS lis_id,
        if((term ->> 'type') = 'sen', lis_id, bioguide_id) AS id,
        coalesce(
            nullif(doc ->> '$.name.official_full', ''),
            (doc ->> '$.name.first') || ' ' || (doc ->> '$.name.last'),
            doc ->> '$.name.first',
            doc ->> '$.name.last'
        ) AS name,
        (term ->> 'type') AS term_type,
        (term ->> 'state') AS state,
        if(json_exists(term, '$.district'), term ->> 'district', 'N/A') AS district,
        if(left(term ->> 'party', 1) IN ('D', 'R', 'I'), left(term ->> 'party', 1), '-') AS party,
        (term ->> 'url') AS url,
        (term ->> 'address') AS address,
        (term ->> 'phone') AS phone,
        coalesce(left(term ->> 'caucus', 1), party) AS caucus
    FROM parsed
), checked AS (
    SELECT *,
        CASE
            WHEN json_type(term) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT json_exists(term, '$.end') THEN 'left_before_2010'
            WHEN NOT coalesce(term ->> 'end', '') ~ '^\d{4}-\d\d-\d\d$' THEN 'malformed'
            WHEN left(term ->> 'end', 4) < '2010' THEN 'left_before_2010'
            WHEN json_type(term, '$.party') = 'NULL' OR (term ->> 'party') = '' THEN 'bad_party'
            WHEN json_type(term, '$.caucus') = 'NULL' OR (term ->> 'caucus') = '' THEN 'bad_party'
            WHEN bioguide_id || id || name || term_type || state || district IS NULL
                THEN 'missing_value'
        END AS fault
    FROM people
)
SELECT * EXCLUDE (term, fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN 'P000000' IN (id, bioguide_id)
            OR count(*) OVER (PARTITION BY fault, id) > 1
            OR count(*) OVER (PARTITION BY fault, bioguide_id) > 1 THEN 'duplicate_key'
        ELSE 'loaded'
    END AS outcome
FROM checked
