SELECT vote_id, category, result, yea, nay
FROM vote_meta JOIN {{roll_call_tallies}} USING (vote_id)
WHERE category IN ('passage', 'amendment', 'nomination')
    AND if(regexp_matches(result, 'Passed|Agreed to|Confirmed'), yea < nay, yea > nay)
