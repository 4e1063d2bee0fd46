-- Uncovered daily traffic, with the month's retainer and active days on SEO rows.
SELECT tenant_id, traffic_date, channel, sessions, amount, active_days
FROM (
    SELECT *, if(channel = 'SEO', date_trunc('month', traffic_date)::DATE, NULL) AS month
    FROM {{suppress_integrated_channels}}
)
LEFT JOIN {{monthly_retainers}} USING (tenant_id, month)
LEFT JOIN {{organic_active_days}} USING (tenant_id, month)
