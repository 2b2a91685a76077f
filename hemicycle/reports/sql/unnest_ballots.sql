SELECT vote_id, legislator_id, position, original_position, source_filename FROM {{listed_voters}}
