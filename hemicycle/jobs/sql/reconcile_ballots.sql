SELECT vote_id, legislator_id,
    CASE WHEN s.position IS NULL THEN 'lost' WHEN f.position IS NULL THEN 'extra' ELSE 'altered' END
        AS problem,
    s.position AS stored_position, s.original_position AS stored_response,
    f.position AS file_position, f.original_position AS file_response, source_filename AS path
FROM ballots s FULL JOIN {{downloaded_ballots}} f USING (vote_id, legislator_id)
WHERE (s.position, s.original_position) IS DISTINCT FROM (f.position, f.original_position)
    AND vote_id IN (SELECT vote_id FROM vote_meta)
    AND vote_id IN (SELECT vote_id FROM {{vote_verdicts}} WHERE reason IS NULL)
