-- Search platform readings whose campaign type counts as cost.
FROM {{counted_ad_days}} WHERE feed LIKE 'search%' AND campaign_type IN ('DISPLAY', 'SEARCH', 'SHOPPING')
