-- Each period in which a campaign had one name.
WITH votes AS (
    SELECT feed[:6] AS platform, campaign_id, ad_date, campaign, count(*) AS readings
    FROM {{counted_ad_days}}
    WHERE campaign_id IS NOT NULL AND ad_date IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
),
named AS (SELECT DISTINCT ON (platform, campaign_id, ad_date) * FROM votes ORDER BY readings DESC, campaign),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY platform, campaign_id ORDER BY ad_date)
        - row_number() OVER (PARTITION BY platform, campaign_id, campaign ORDER BY ad_date) AS island
    FROM named
)
SELECT platform, campaign_id, row_number() OVER periods - 1 AS renamings, campaign,
    lag(campaign) OVER periods AS previous_name, min(ad_date) AS first_day, max(ad_date) AS last_day, count(*) AS days
FROM numbered
GROUP BY platform, campaign_id, campaign, island
WINDOW periods AS (PARTITION BY platform, campaign_id ORDER BY min(ad_date))
