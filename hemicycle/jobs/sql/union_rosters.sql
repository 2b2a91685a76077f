WITH parsed AS (SELECT list_name, try_cast(body AS JSON) AS doc FROM roster)
SELECT
    (doc ->> '$.id.bioguide') AS bioguide_id,
    (doc ->> '$.id.lis') AS lis_id,
    (doc ->> '$.name.last') AS last_name,
    coalesce(json_array_length(doc, '$.terms'), 0)::INT AS term_count,
    (doc ->> '$.terms[#-1].end') AS final_end
FROM parsed
WHERE list_name IN ('current', 'historical') AND json_type(doc) = 'OBJECT'
