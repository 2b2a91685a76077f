-- The roll calls of a load into an empty table.
WITH vote_meta AS (FROM vote_meta LIMIT 0) FROM {{load_roll_calls}}
