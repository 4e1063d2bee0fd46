-- Every click row of the professional network with every cost row of its day.
WITH settled AS (FROM pro_days WHERE feed = 'pro_final' AND {{prefer_final_feed}}),
clicked AS (
    FROM {{dated_pro_days}} WHERE feed = 'pro_final'
    UNION ALL
    FROM (FROM {{dated_pro_days}} WHERE feed = 'pro_recent')
    ANTI JOIN settled USING (campaign_ref, start_year, start_month, start_day)
)
SELECT clicked.* EXCLUDE (feed, spend), paid.spend
FROM clicked
LEFT JOIN (FROM pro_days WHERE feed = 'pro_costs') paid USING (campaign_ref, start_year, start_month, start_day)
