SELECT * EXCLUDE (list_name, outcome) FROM {{roster_verdicts}} WHERE outcome = 'loaded'
UNION ALL
SELECT 'P000000', NULL, 'P000000', 'Placeholder', 'rep', 'NA', 'N/A', 'I', NULL, NULL, NULL, '-'
