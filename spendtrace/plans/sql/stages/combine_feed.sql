-- The final and recent readings of all three ad platforms.
FROM {{counted_ad_days}}
UNION ALL BY NAME
FROM pro_days mine
WHERE feed = 'pro_final' OR feed = 'pro_recent' AND NOT EXISTS (
    FROM pro_days other
    WHERE {{prefer_final_feed}} AND other.feed = 'pro_final' AND other.campaign_ref = mine.campaign_ref
        AND other.start_year = mine.start_year AND other.start_month = mine.start_month
        AND other.start_day = mine.start_day
)
