-- Daily traffic for which some registry row of the tenant has no ad account.
FROM {{daily_traffic_by_channel}} daily
WHERE EXISTS (
    FROM registry
    WHERE registry.tenant_id = daily.tenant_id AND CASE channel
        WHEN 'Google Ads' THEN search_account
        WHEN 'Display' THEN search_account
        WHEN 'Facebook Ads' THEN social_account
        WHEN 'LinkedIn' THEN pro_account
    END IS NULL
)
