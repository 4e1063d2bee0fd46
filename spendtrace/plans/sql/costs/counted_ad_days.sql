-- The final and recent readings of the search and the social platform.
SELECT * REPLACE (campaign_id::VARCHAR AS campaign_id)
FROM ad_days mine
WHERE feed IN ('search_final', 'social_final')
    OR feed IN ('search_recent', 'social_recent') AND NOT EXISTS (
        FROM ad_days other
        WHERE {{prefer_final_feed}} AND other.feed = replace(mine.feed, 'recent', 'final')
            AND other.account = mine.account AND other.campaign_id = mine.campaign_id AND other.ad_date = mine.ad_date
    )
