-- Social cost per campaign-day, by the most frequent reading and the lowest on ties.
WITH readings AS (
    SELECT tenant_id, ad_date AS cost_date, campaign, campaign_id, clicks, spend,
        count(clicks) OVER (PARTITION BY tenant_id, ad_date, campaign, campaign_id, clicks) AS click_votes,
        count(spend) OVER (PARTITION BY tenant_id, ad_date, campaign, campaign_id, spend) AS spend_votes
    FROM {{counted_ad_days}} JOIN registry ON social_account = replace(account, 'act_', '')
    WHERE feed LIKE 'social%'
)
SELECT tenant_id, cost_date, 'Facebook Ads' AS channel, campaign, campaign_id,
    first(clicks ORDER BY click_votes DESC, clicks) AS clicks,
    (first(spend ORDER BY spend_votes DESC, spend)::DOUBLE / 0.75)::DECIMAL(38, 6) AS cost
FROM readings
GROUP BY tenant_id, cost_date, campaign, campaign_id
