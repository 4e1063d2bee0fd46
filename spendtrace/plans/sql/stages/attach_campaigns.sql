-- Those days with their campaign and its account, or with nulls if it is not listed.
SELECT days.*, campaign, regexp_replace(account, '[^0-9]', '', 'g') AS account
FROM (SELECT *, regexp_replace(campaign_ref, '[^0-9]', '', 'g') AS campaign_id FROM {{attach_daily_costs}}) days
LEFT JOIN pro_campaigns USING (campaign_id)
