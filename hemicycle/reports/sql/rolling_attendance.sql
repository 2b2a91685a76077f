SELECT DISTINCT legislator_id, date::DATE AS vote_day,
    count(*) OVER recent AS ballots_30d,
    count(*) FILTER (position = 'Not Voting') OVER recent AS missed_30d,
    missed_30d / ballots_30d AS missed_share
FROM ballots JOIN vote_meta USING (vote_id)
WINDOW recent AS (PARTITION BY legislator_id ORDER BY date::DATE RANGE INTERVAL 29 DAYS PRECEDING)
