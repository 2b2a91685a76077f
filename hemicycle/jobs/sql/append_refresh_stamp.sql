-- The history after a trial run, whose clock shows 10:30 in New York.
SELECT last_update, tz FROM site_meta
UNION ALL
SELECT TIMESTAMP '2027-01-04 10:30:00' AS stamp, 'America/New_York'
WHERE stamp NOT IN (SELECT last_update FROM site_meta)
