-- Monthly return on spend at four levels.
WITH facts AS (
    SELECT month, tenant_id, coalesce(last_touch, 'Unknown') AS channel, 1 AS won, revenue
    FROM {{attributed_conversions}}
    UNION ALL BY NAME
    FROM {{monthly_channel_costs}} WHERE tenant_id IS NOT NULL AND month IS NOT NULL AND cost IS NOT NULL
)
SELECT month, ['tenant_channel', 'tenant', 'channel', 'agency'][1 + grouping(tenant_id, channel)] AS level,
    tenant_id, channel, count(won) AS conversions, sum(revenue) AS revenue, sum(cost) AS cost,
    sum(revenue)::DOUBLE / nullif(sum(cost), 0) AS roi
FROM facts
GROUP BY month, CUBE (tenant_id, channel)
