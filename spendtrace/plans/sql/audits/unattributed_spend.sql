-- Monthly cost that no conversion carries.
SELECT *,
    CASE
        WHEN tenant_id IS NULL OR month IS NULL THEN 'incomplete'
        WHEN channel IN ('Display', 'Shopping') THEN 'unreachable_channel'
        ELSE 'no_conversion'
    END AS reason
FROM {{monthly_channel_costs}}
ANTI JOIN (SELECT *, last_touch AS channel FROM {{attributed_conversions}}) USING (tenant_id, month, channel)
WHERE cost IS NOT NULL
