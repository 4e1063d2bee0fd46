-- Distinct visitors, times and channels.
SELECT DISTINCT client_id, start_time, session_channel AS channel
FROM {{session_channels}}
WHERE client_id IS NOT NULL AND start_time IS NOT NULL
