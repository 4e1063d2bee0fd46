-- Rows per table and verdict.
SELECT table_name,
    CASE
        WHEN owner IS NULL OR owner = '' THEN 'missing_owner'
        WHEN row_date IS NULL THEN 'bad_date'
        WHEN NOT measured THEN 'missing_measure'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count
FROM {{row_essentials}}
GROUP BY ALL
