-- The amendments after their files are loaded and placeholders are added.
WITH loaded AS {{load_amendments}}, stand_ins AS (
    WITH amendments AS (FROM loaded) FROM {{placeholder_amendments}}
)
SELECT * FROM stand_ins
UNION ALL BY NAME
SELECT * FROM loaded ANTI JOIN stand_ins USING (amendment_id)
