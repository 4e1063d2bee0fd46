-- Visitor ids with at least a thousandth of all sessions.
SELECT client_id, count(*) AS sessions, sum(count(*)) OVER ()::BIGINT AS total_sessions
FROM web_sessions
WHERE client_id IS NOT NULL
GROUP BY client_id
QUALIFY sessions * 1000 >= total_sessions
