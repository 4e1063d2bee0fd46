-- Clicks, cost, enquirers and buyers per tenant, month and channel.
WITH people AS (
    SELECT tenant_id, date_trunc('month', lead_date)::DATE AS month, coalesce(last_touch, 'Unknown') AS channel,
        count(*) AS asked, count(sale_date) AS bought
    FROM {{enquirer_outcomes}}
    GROUP BY ALL
),
spent AS (
    SELECT tenant_id, date_trunc('month', cost_date)::DATE AS month, channel,
        sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
    FROM {{daily_channel_costs}}
    WHERE tenant_id IS NOT NULL AND cost_date IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, month, channel, clicks, cost, coalesce(asked, 0) AS enquirers, coalesce(bought, 0) AS buyers,
    bought / asked AS conversion_rate,
    cost::DOUBLE / asked AS cost_per_enquirer,
    cost::DOUBLE / nullif(bought, 0) AS cost_per_buyer
FROM people FULL JOIN spent USING (tenant_id, month, channel)
