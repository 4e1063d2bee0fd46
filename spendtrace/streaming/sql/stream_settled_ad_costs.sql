-- The final cost table of the stream, as if no recent reading had ever been sent for a day that has a final one.
WITH standing AS (
    SELECT mine.*
    FROM ad_days mine ANTI JOIN ad_days other
        ON ends_with(mine.feed, '_recent') AND other.feed = replace(mine.feed, '_recent', '_final')
            AND other.account = mine.account AND other.campaign_id = mine.campaign_id AND other.ad_date = mine.ad_date
)
FROM (WITH ad_days AS (FROM standing) FROM {{inline stream_ad_costs}})
