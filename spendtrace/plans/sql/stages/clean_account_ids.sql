-- Every outside account as the registry spells it, with its number of rows.
WITH mentions AS (
    SELECT 'ledger' AS kind, ledger_id AS account FROM contacts
    UNION ALL SELECT 'call', account FROM phone_calls
    UNION ALL SELECT 'billing', contact_id FROM invoices WHERE ledger_id = 'AGENCY'
    UNION ALL SELECT feed[:6], if(feed LIKE 'social%', replace(account, 'act_', ''), account) FROM {{counted_ad_days}}
    UNION ALL SELECT 'pro', regexp_replace(account, '[^0-9]', '', 'g') FROM pro_campaigns
    UNION ALL SELECT 'traffic', profile FROM site_traffic
)
SELECT kind, account, count(*) AS row_count FROM mentions WHERE account IS NOT NULL GROUP BY ALL
