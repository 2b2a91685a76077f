-- The rows of the four merged tables, each as its key and its other values.
SELECT 'bills' AS table_name, [bill_id] AS row_key,
    [bill_type, bill_number, title, short_title, sponsor_id, status, status_at::TEXT, congress,
        source_filename] AS row_values
FROM bills
UNION ALL
SELECT 'amendments', [amendment_id],
    [bill_id, sponsor_id, chamber, purpose, congress, source_filename]
FROM amendments
UNION ALL
SELECT 'vote_meta', [vote_id],
    [vote_number::TEXT, bill_id, chamber, date::TEXT, result, category, nomination_title,
        amendment_id, source_filename]
FROM vote_meta
UNION ALL
SELECT 'ballots', [vote_id, legislator_id], [position, original_position] FROM ballots
