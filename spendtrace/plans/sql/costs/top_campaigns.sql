-- The five costliest campaigns of each tenant and month.
WITH campaigns AS (
    SELECT tenant_id, date_trunc('month', cost_date)::DATE AS month, channel, campaign_id,
        first(campaign ORDER BY campaign IS NULL, cost_date DESC, campaign) AS campaign,
        sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
    FROM {{ad_costs}}
    WHERE tenant_id IS NOT NULL AND cost_date IS NOT NULL AND campaign_id IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, month,
    row_number() OVER (PARTITION BY tenant_id, month ORDER BY cost DESC, channel, campaign_id)::INT AS place,
    channel, campaign_id, campaign, clicks, cost,
    cost::DOUBLE / nullif(clicks, 0) AS cost_per_click,
    cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY tenant_id, month), 0) AS cost_share
FROM campaigns
QUALIFY place <= 5
