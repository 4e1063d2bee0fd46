-- Conversions per sequence of first-touched channels.
WITH stops AS (
    SELECT path, tenant_id, entity_id, revenue, channel, min(step) AS step, count(start_time) AS touches
    FROM {{conversion_touches}}
    GROUP BY ALL
),
routed AS (
    SELECT path, tenant_id, entity_id, revenue, string_agg(channel, ' > ' ORDER BY step) AS route,
        sum(touches) AS touches
    FROM stops
    GROUP BY ALL
)
SELECT tenant_id, route, count(*) AS conversions, sum(touches)::BIGINT AS touches, sum(revenue) AS revenue
FROM routed
GROUP BY ALL
