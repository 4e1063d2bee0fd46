-- Search, display and shopping cost per campaign-day.
SELECT tenant_id, ad_date AS cost_date, channel, campaign, campaign_id,
    sum(clicks)::BIGINT AS clicks, (sum(cost_micros) / 750000)::DECIMAL(38, 6) AS cost
FROM {{ad_channel_labels}} JOIN registry ON search_account = account
GROUP BY ALL
