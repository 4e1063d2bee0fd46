-- The ad readings that reach no tenant's dated cost, by campaign, day and first reason.
WITH tenants AS (FROM registry WHERE tenant_id IS NOT NULL),
readings AS (
    SELECT feed[:6] AS platform, account, campaign_id AS campaign_key, ad_date AS cost_date,
        CASE
            WHEN NOT EXISTS (
                FROM tenants
                WHERE if(feed LIKE 'search%', search_account = account, social_account = replace(account, 'act_', ''))
            ) THEN 'no_tenant'
            WHEN feed LIKE 'search%' AND coalesce(campaign_type, '') NOT IN ('SEARCH', 'DISPLAY', 'SHOPPING')
                THEN 'unsupported_type'
            WHEN ad_date IS NULL THEN 'bad_date'
        END AS reason,
        clicks, if(feed LIKE 'search%', cost_micros * 0.000001, spend)::DECIMAL(38, 6) AS spend
    FROM {{counted_ad_days}}
    UNION ALL
    SELECT 'pro', NULL, campaign_ref, day,
        CASE
            WHEN NOT EXISTS (FROM pro_campaigns WHERE campaign_id = digits) THEN 'unlisted_campaign'
            WHEN NOT EXISTS (
                FROM pro_campaigns JOIN tenants ON pro_account = regexp_replace(account, '[^0-9]', '', 'g')
                WHERE campaign_id = digits
            ) THEN 'no_tenant'
            WHEN feed = 'pro_costs' AND NOT EXISTS (
                FROM pro_days other
                WHERE other.feed IN ('pro_final', 'pro_recent') AND other.campaign_ref = mine.campaign_ref
                    AND other.start_year = mine.start_year AND other.start_month = mine.start_month
                    AND other.start_day = mine.start_day
            ) THEN 'no_click_row'
            WHEN day IS NULL THEN 'bad_date'
        END,
        if(feed = 'pro_costs', NULL, clicks), if(feed = 'pro_costs', spend, NULL)
    FROM (SELECT *, regexp_replace(campaign_ref, '[^0-9]', '', 'g') AS digits FROM {{dated_pro_days}}) mine
    WHERE feed IN ('pro_final', 'pro_recent', 'pro_costs')
), voted AS (
    SELECT *,
        count(clicks) OVER (PARTITION BY platform, account, campaign_key, cost_date, reason, clicks) AS click_votes,
        count(spend) OVER (PARTITION BY platform, account, campaign_key, cost_date, reason, spend) AS spend_votes
    FROM readings WHERE reason IS NOT NULL
)
SELECT platform, account, campaign_key, cost_date, reason, count(*) AS row_count,
    if(platform = 'social', first(clicks ORDER BY click_votes DESC, clicks), sum(clicks))::BIGINT AS clicks,
    if(platform = 'social', first(spend ORDER BY spend_votes DESC, spend), sum(spend)) AS spend
FROM voted
GROUP BY platform, account, campaign_key, cost_date, reason
