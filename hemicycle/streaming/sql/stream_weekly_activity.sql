SELECT chamber, (date::DATE - days_back::INT)::TIMESTAMP AS period_start, count(*) AS roll_calls,
    count(amendment_id) AS amendment_votes,
    count(*) FILTER (regexp_matches(result, 'Passed|Agreed to|Confirmed')) AS carried
FROM (SELECT *, unnest(range(7)) AS days_back FROM vote_meta)
GROUP BY ALL
