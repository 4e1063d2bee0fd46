-- Every web session with its two labels.
SELECT client_id, start_time,
    CASE
        WHEN known_channel IS NOT NULL THEN known_channel
        WHEN lower(s.source) = 'google' AND channel LIKE '%Paid Search%' THEN 'Google Ads'
        WHEN channel = 'Direct' THEN 'Direct'
        WHEN channel = 'Display' THEN 'Display'
        WHEN s.medium = 'email' THEN 'Email'
        ELSE 'Other'
    END AS session_channel,
    CASE
        WHEN {{full_channel_labels}} THEN session_channel
        WHEN session_channel = 'Social' THEN 'LinkedIn'
        WHEN session_channel IN ('Display', 'Email') THEN 'Other'
        ELSE session_channel
    END AS last_touch
FROM web_sessions s JOIN {{origin_channels}} o ON [o.source, o.medium] IS NOT DISTINCT FROM [s.source, s.medium]
