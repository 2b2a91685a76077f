-- The amendments and placeholders of a load into an empty table.
WITH amendments AS (FROM amendments LIMIT 0) FROM {{amendments_with_placeholders}}
