-- Professional-network cost per campaign-day.
SELECT tenant_id, day AS cost_date, 'LinkedIn' AS channel, campaign, campaign_id,
    sum(clicks)::BIGINT AS clicks, (sum(spend)::DOUBLE / 0.75)::DECIMAL(38, 6) AS cost
FROM {{pro_click_costs}}
JOIN pro_campaigns ON campaign_id = regexp_replace(campaign_ref, '[^0-9]', '', 'g')
JOIN registry ON pro_account = regexp_replace(account, '[^0-9]', '', 'g')
GROUP BY tenant_id, day, campaign, campaign_id
