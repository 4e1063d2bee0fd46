-- Site traffic with its date and channel.
SELECT t.*,
    CASE
        WHEN known_channel IS NOT NULL THEN known_channel
        WHEN lower(t.source) = 'google' AND t.medium IN ('cpc', 'ppc') AND network <> 'Content' THEN 'Google Ads'
        WHEN t.source = '(direct)' AND t.medium IN ('(not set)', '(none)') THEN 'Direct'
        WHEN t.medium IN ('display', 'cpm', 'banner') OR network = 'Content' THEN 'Display'
        WHEN t.medium = 'email' THEN 'Email'
        ELSE 'Other'
    END AS channel
FROM {{dated_traffic}} t JOIN {{origin_channels}} o ON [o.source, o.medium] IS NOT DISTINCT FROM [t.source, t.medium]
