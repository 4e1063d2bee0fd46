-- Professional-network clicks and spend per campaign reference and day.
SELECT campaign_ref, start_year, start_month, start_day, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend
FROM {{pro_click_costs}}
GROUP BY ALL
