SELECT
    row_number() OVER (ORDER BY chamber, vote_number, vote_id, sponsor_party NULLS FIRST)
        AS line_number,
    chamber, vote_number, vote_id, sponsor_name, sponsor_party
FROM {{enriched_vote_meta}}
