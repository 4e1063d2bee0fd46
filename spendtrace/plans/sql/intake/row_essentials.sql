-- The owner and date of every event row, and whether it has its measure.
SELECT 'invoices' AS table_name, ledger_id AS owner, invoice_date AS row_date, amount IS NOT NULL AS measured
FROM invoices
UNION ALL SELECT 'uploaded_sales', tenant_id, sale_date, revenue IS NOT NULL FROM uploaded_sales
UNION ALL SELECT 'web_forms', tenant_id, lead_utc::DATE, true FROM web_forms
UNION ALL SELECT 'phone_calls', account, lead_utc::DATE, true FROM phone_calls
UNION ALL SELECT 'web_sessions', client_id, start_time::DATE, true FROM web_sessions
UNION ALL SELECT 'site_traffic', profile, day, sessions IS NOT NULL FROM {{dated_traffic}}
UNION ALL
SELECT 'ad_days', account, ad_date, if(feed LIKE 'search%', cost_micros IS NOT NULL, spend IS NOT NULL) FROM ad_days
UNION ALL
SELECT 'pro_days', campaign_ref, day, if(feed = 'pro_costs', spend IS NOT NULL, clicks IS NOT NULL)
FROM {{dated_pro_days}}
