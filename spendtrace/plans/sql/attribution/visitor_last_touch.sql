-- Each visitor's latest session.
SELECT DISTINCT ON (client_id) client_id, start_time, last_touch
FROM {{session_channels}}
WHERE client_id IS NOT NULL
ORDER BY start_time DESC NULLS LAST, last_touch
