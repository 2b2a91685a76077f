SELECT * EXCLUDE (reason) FROM {{bill_verdicts}} WHERE reason IS NULL
