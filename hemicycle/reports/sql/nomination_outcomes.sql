SELECT regexp_extract(vote_id, '-([0-9]+)\.', 1) AS congress, nomination_title,
    count(*) AS roll_calls,
    min(date) FILTER (category = 'cloture') AS cloture_date,
    last(vote_id ORDER BY date, vote_id) FILTER (category = 'nomination') AS final_vote_id,
    last(result ORDER BY date, vote_id) FILTER (category = 'nomination') AS final_result,
    floor(epoch(max(date) FILTER (category = 'nomination') - cloture_date))::BIGINT AS wait_seconds
FROM vote_meta
WHERE nomination_title IS NOT NULL AND congress <> ''
GROUP BY congress, nomination_title
