WITH nominations AS (
    SELECT nomination_title, date, left(nomination_title, 10) AS subject_key,
        date = max(date) OVER (PARTITION BY subject_key) AS is_latest
    FROM vote_meta
    WHERE bill_id IS NULL AND nomination_title IS NOT NULL
)
SELECT subject_key, count(DISTINCT nomination_title) AS title_count, count(*) AS roll_calls,
    max(date) AS latest_date,
    title_count - count(DISTINCT nomination_title) FILTER (is_latest) AS hidden_titles
FROM nominations
GROUP BY subject_key
HAVING title_count > 1
