SELECT list_name, outcome, count(*) AS people FROM {{roster_verdicts}} GROUP BY ALL
