-- Every two Yeas or Nays on one roll call, each ballot with itself included.
WITH sided AS (SELECT * FROM ballots WHERE position IN ('Yea', 'Nay'))
SELECT vote_id, a.legislator_id AS member_a, b.legislator_id AS member_b,
    a.position = b.position AS agree
FROM sided a JOIN sided b USING (vote_id)
