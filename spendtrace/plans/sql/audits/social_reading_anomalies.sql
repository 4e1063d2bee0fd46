-- Social campaign-days whose readings disagree.
WITH readings AS (
    SELECT replace(account, 'act_', '') AS account, ad_date, campaign, campaign_id, clicks, spend
    FROM {{counted_ad_days}}
    WHERE feed LIKE 'social%'
),
voted AS (
    SELECT *,
        count(clicks) OVER (PARTITION BY account, ad_date, campaign, campaign_id, clicks) AS click_votes,
        count(spend) OVER (PARTITION BY account, ad_date, campaign, campaign_id, spend) AS spend_votes
    FROM readings
),
decided AS (
    SELECT *,
        first_value(spend) OVER (day ORDER BY spend_votes DESC, spend) AS usual_spend,
        first_value(clicks) OVER (day ORDER BY click_votes DESC, clicks) AS usual_clicks,
        max(spend_votes) OVER day AS most_votes
    FROM voted
    WINDOW day AS (PARTITION BY account, ad_date, campaign, campaign_id)
)
SELECT account, ad_date, campaign, campaign_id, count(*) AS readings, usual_spend, usual_clicks,
    count(*) FILTER (spend <> usual_spend OR clicks <> usual_clicks) AS odd_readings,
    max(spend) AS max_spend,
    count(DISTINCT spend) FILTER (spend_votes = most_votes) > 1 AS spend_tied
FROM decided
GROUP BY ALL
HAVING count(DISTINCT spend) > 1 OR count(DISTINCT clicks) > 1
