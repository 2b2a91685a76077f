SELECT vote_number, vote_id, bill_id, chamber, date, result, category, nomination_title,
    source_filename, coalesce(bill_id, left(nomination_title, 10)) AS unique_matching_field
FROM vote_meta
WHERE unique_matching_field IS NOT NULL
QUALIFY rank() OVER (PARTITION BY unique_matching_field ORDER BY date DESC) = 1
