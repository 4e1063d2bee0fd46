-- Ad readings and traffic rows under each registry row that has their account.
SELECT tenant_id, 'search' AS kind, account, ad_date AS row_date, campaign_id, clicks
FROM {{counted_ad_days}} JOIN registry ON search_account = account WHERE feed LIKE 'search%'
UNION ALL
SELECT tenant_id, 'social', social_account, ad_date, campaign_id, clicks
FROM {{counted_ad_days}} JOIN registry ON social_account = replace(account, 'act_', '') WHERE feed LIKE 'social%'
UNION ALL
SELECT tenant_id, 'pro', account, day, campaign_id, clicks
FROM {{attach_campaigns}}
LEFT JOIN (SELECT DISTINCT start_year, start_month, start_day, day FROM {{dated_pro_days}})
    USING (start_year, start_month, start_day)
JOIN registry ON pro_account = account
UNION ALL
SELECT tenant_id, 'traffic', profile, day, NULL, sessions
FROM {{dated_traffic}} JOIN registry ON traffic_profile = profile
