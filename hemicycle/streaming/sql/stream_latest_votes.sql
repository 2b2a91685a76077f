SELECT vote_id, unique_matching_field, date, result FROM {{latest_vote_ids}}
