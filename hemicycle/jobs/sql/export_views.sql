SELECT 'latest_vote_ids' AS table_name, count(*) AS delivered FROM {{latest_vote_ids}}
UNION ALL
SELECT 'enriched_vote_meta', count(*) FROM {{enriched_vote_meta}}
