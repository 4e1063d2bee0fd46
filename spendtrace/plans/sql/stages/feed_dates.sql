-- Rows per table and day.
SELECT table_name, row_date, count(*) AS row_count FROM {{row_essentials}} GROUP BY ALL
