-- Monthly ad cost as reported, and without the recent readings of days that are final.
WITH settled_ads AS (
    FROM ad_days mine
    WHERE NOT EXISTS (
        FROM ad_days other
        WHERE mine.feed LIKE '%recent' AND other.feed = replace(mine.feed, 'recent', 'final')
            AND other.account = mine.account AND other.campaign_id = mine.campaign_id AND other.ad_date = mine.ad_date
    )
),
settled_pro AS (
    FROM pro_days WHERE feed <> 'pro_recent'
    UNION ALL
    FROM (FROM pro_days WHERE feed = 'pro_recent')
    ANTI JOIN (FROM pro_days WHERE feed = 'pro_final') USING (campaign_ref, start_year, start_month, start_day)
),
both_ways AS (
    SELECT false AS settled, * FROM {{ad_costs}}
    UNION ALL
    SELECT true, * FROM (WITH ad_days AS (FROM settled_ads), pro_days AS (FROM settled_pro) FROM {{inline ad_costs}})
)
SELECT tenant_id, channel, date_trunc('month', cost_date)::DATE AS month,
    coalesce(sum(cost) FILTER (NOT settled), 0) AS reported_cost,
    coalesce(sum(cost) FILTER (settled), 0) AS settled_cost,
    reported_cost - settled_cost AS overstated_cost,
    coalesce(sum(clicks) FILTER (NOT settled), 0)::BIGINT AS reported_clicks,
    coalesce(sum(clicks) FILTER (settled), 0)::BIGINT AS settled_clicks
FROM both_ways
GROUP BY tenant_id, channel, month
