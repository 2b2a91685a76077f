SELECT * FROM {{enriched_vote_meta}}
