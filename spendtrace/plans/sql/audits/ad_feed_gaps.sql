-- Runs of missing days in each campaign's feed.
WITH present AS (
    SELECT feed[:6] AS series, campaign_id AS campaign_key, ad_date AS day FROM {{counted_ad_days}}
    UNION SELECT 'pro', campaign_ref, day FROM {{dated_pro_days}} WHERE feed IN ('pro_final', 'pro_recent')
    UNION SELECT feed, campaign_ref, day FROM {{dated_pro_days}} WHERE feed = 'pro_costs'
)
SELECT series, campaign_key, earlier.day + 1 AS gap_start, min(later.day) - 1 AS gap_end,
    (min(later.day) - earlier.day - 1)::INT AS missing_days
FROM present earlier JOIN present later USING (series, campaign_key)
WHERE later.day > earlier.day
GROUP BY series, campaign_key, earlier.day
HAVING missing_days > 0
