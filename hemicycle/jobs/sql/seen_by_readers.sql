-- The latest roll calls with their sponsors and ballot counts.
SELECT vote_id, unique_matching_field, e.result, sponsor_name, sponsor_party,
    coalesce(ballot_count, 0) AS ballot_count
FROM {{enriched_vote_meta}} e JOIN {{latest_vote_ids}} USING (vote_id)
LEFT JOIN (SELECT vote_id, count(*) AS ballot_count FROM ballots GROUP BY ALL) USING (vote_id)
