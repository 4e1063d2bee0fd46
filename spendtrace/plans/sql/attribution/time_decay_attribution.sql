-- Conversions and revenue per channel, with a touch's weight halving every 168 hours.
WITH weighted AS (
    SELECT path, tenant_id, entity_id, month, revenue, coalesce(channel, 'Unknown') AS channel,
        coalesce(pow(0.5, (max(epoch(start_time)) OVER buyer - epoch(start_time)) / (168 * 3600)), 1) AS weight
    FROM {{conversions}} won
    LEFT JOIN {{visitor_touches}} visit ON visit.client_id = won.client_id AND start_time <= lead_utc
    WINDOW buyer AS (PARTITION BY path, tenant_id, entity_id)
)
SELECT tenant_id, month, channel, sum(part) AS conversions, sum(part * coalesce(revenue, 0)) AS revenue
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY path, tenant_id, entity_id) AS part FROM weighted)
GROUP BY ALL
