-- Cost per tenant, channel and month.
SELECT tenant_id, channel, date_trunc('month', cost_date)::DATE AS month, sum(cost) AS cost
FROM {{daily_channel_costs}}
GROUP BY ALL
