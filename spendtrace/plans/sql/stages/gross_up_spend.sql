-- What each ad platform charged per campaign-day, beside what the tenant pays.
SELECT *, coalesce(cost_micros / 750000, spend::DOUBLE / 0.75)::DECIMAL(38, 6) AS cost
FROM (
    SELECT tenant_id, ad_date AS cost_date, channel, campaign, campaign_id, sum(cost_micros)::BIGINT AS cost_micros
    FROM {{ad_channel_labels}} JOIN registry ON search_account = account
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * EXCLUDE (clicks, cost), (cost::DOUBLE * 0.75)::DECIMAL(38, 2) AS spend
    FROM (FROM {{social_daily_cost}} UNION ALL FROM {{pro_daily_cost}})
)
