WITH loaded AS {{load_bills}}, compared AS (
    SELECT bill_id,
        unnest(['title', 'short_title', 'sponsor_id', 'status', 'status_at']) AS field,
        unnest([b.title, b.short_title, b.sponsor_id, b.status, strftime(b.status_at, '%x %X')])
            AS old_value,
        unnest([l.title, l.short_title, l.sponsor_id, l.status, strftime(l.status_at, '%x %X')])
            AS new_value
    FROM loaded l JOIN bills b USING (bill_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT bill_id, 'bill_id', NULL, bill_id FROM loaded ANTI JOIN bills USING (bill_id)
