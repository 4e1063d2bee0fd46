-- Each conversion's latest session up to its lead.
SELECT DISTINCT ON (path, tenant_id, entity_id) path, tenant_id, entity_id, month, revenue, won.last_touch,
    start_time AS prior_time, visit.last_touch AS prior_touch,
    visit.last_touch IS DISTINCT FROM won.last_touch AS changed
FROM {{attributed_conversions}} won
LEFT JOIN {{session_channels}} visit ON visit.client_id = won.client_id AND start_time <= lead_utc
ORDER BY start_time DESC, visit.last_touch
