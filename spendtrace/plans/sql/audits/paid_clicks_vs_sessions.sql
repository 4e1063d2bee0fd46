-- Billed clicks beside recorded sessions.
WITH billed AS (
    SELECT tenant_id, cost_date AS activity_date, channel, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
    FROM {{ad_costs}}
    GROUP BY ALL
),
seen AS (SELECT tenant_id, traffic_date AS activity_date, channel, sessions FROM {{daily_traffic_by_channel}})
SELECT *, sessions / nullif(clicks, 0) AS sessions_per_click,
    CASE WHEN seen.channel IS NULL THEN 'ads' WHEN billed.channel IS NULL THEN 'site' ELSE 'both' END AS seen_in
FROM billed FULL JOIN seen USING (tenant_id, activity_date, channel)
WHERE tenant_id IS NOT NULL AND activity_date IS NOT NULL
    AND channel IN ('Google Ads', 'Display', 'Facebook Ads', 'LinkedIn')
