-- Each campaign-day once, from its final readings if it has any.
WITH counting AS (
    SELECT {platform: feed[:6], account: account, campaign_id: campaign_id::VARCHAR, ad_date: ad_date} AS day,
        feed LIKE '%final' AS settled, campaign, campaign_type, clicks, cost_micros, spend
    FROM ad_days
    WHERE feed IN ('search_final', 'search_recent', 'social_final', 'social_recent')
    QUALIFY settled = bool_or(settled) OVER (PARTITION BY day)
),
voted AS (
    SELECT *,
        count(campaign) OVER (PARTITION BY day, campaign) AS name_votes,
        count(campaign_type) OVER (PARTITION BY day, campaign_type) AS type_votes,
        count(clicks) OVER (PARTITION BY day, clicks) AS click_votes,
        count(cost_micros) OVER (PARTITION BY day, cost_micros) AS cost_votes,
        count(spend) OVER (PARTITION BY day, spend) AS spend_votes
    FROM counting
)
SELECT day.platform, day.account, day.campaign_id, day.ad_date, settled,
    first(campaign ORDER BY name_votes DESC, campaign) AS campaign,
    first(campaign_type ORDER BY type_votes DESC, campaign_type) AS campaign_type,
    first(clicks ORDER BY click_votes DESC, clicks) AS clicks,
    first(cost_micros ORDER BY cost_votes DESC, cost_micros) AS cost_micros,
    first(spend ORDER BY spend_votes DESC, spend) AS spend
FROM voted
GROUP BY ALL
