-- Uncovered site traffic, with each retainer spread over its active days.
SELECT tenant_id, traffic_date AS cost_date, channel, channel AS campaign, channel AS campaign_id,
    sessions AS clicks, (amount::DOUBLE / active_days)::DECIMAL(38, 6) AS cost
FROM {{attach_monthly_retainer}}
