-- Those readings with their channel.
SELECT *, MAP {'DISPLAY': 'Display', 'SEARCH': 'Google Ads', 'SHOPPING': 'Shopping'}[campaign_type] AS channel
FROM {{supported_campaigns}}
