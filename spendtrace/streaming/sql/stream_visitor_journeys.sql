-- Each visitor's runs of touches without a silence of more than 168 hours.
WITH spaced AS (
    SELECT *, start_time > lag(start_time) OVER visits + INTERVAL 168 HOURS AS after_silence
    FROM {{visitor_touches}}
    WINDOW visits AS (PARTITION BY client_id ORDER BY start_time, channel)
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY client_id ORDER BY start_time, channel) AS journey
    FROM spaced
)
SELECT client_id, min(start_time) AS journey_start, max(start_time) AS journey_end, count(*) AS touches,
    first(channel ORDER BY start_time, channel) AS first_channel,
    last(channel ORDER BY start_time, channel) AS last_channel
FROM numbered
GROUP BY client_id, journey
