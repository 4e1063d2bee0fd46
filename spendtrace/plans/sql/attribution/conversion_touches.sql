-- Every conversion with each of its touches in the 720 hours before the lead, numbered in order.
SELECT path, tenant_id, entity_id, month, revenue, start_time, coalesce(channel, 'Unknown') AS channel,
    row_number() OVER (buyer ORDER BY start_time, channel) AS step, count(*) OVER buyer AS steps
FROM {{conversions}} won
LEFT JOIN {{visitor_touches}} visit
    ON visit.client_id = won.client_id AND start_time BETWEEN lead_utc - INTERVAL 720 HOURS AND lead_utc
WINDOW buyer AS (PARTITION BY path, tenant_id, entity_id)
