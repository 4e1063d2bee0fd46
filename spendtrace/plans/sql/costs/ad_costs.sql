-- Daily cost on the three ad platforms.
SELECT 'search' AS origin, * FROM {{search_daily_cost}}
UNION ALL SELECT 'social', * FROM {{social_daily_cost}}
UNION ALL SELECT 'pro', * FROM {{pro_daily_cost}}
