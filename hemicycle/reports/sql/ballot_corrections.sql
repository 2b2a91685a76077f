SELECT vote_id, legislator_id, b.position AS old_position, d.position AS new_position,
    source_filename AS path
FROM {{downloaded_ballots}} d
JOIN ballots b USING (vote_id, legislator_id)
WHERE b.position <> d.position
