SELECT vote_number, vote_id, bill_id, chamber, date, result, category, nomination_title,
    source_filename, amendment_type, reason
FROM {{resolved_votes}}
