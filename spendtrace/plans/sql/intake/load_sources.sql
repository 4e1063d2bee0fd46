-- Rows and distinct rows of each source.
SELECT 'registry' AS source_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM registry t
UNION ALL SELECT 'contacts', count(*), count(DISTINCT t) FROM contacts t
UNION ALL SELECT 'contact_phones', count(*), count(DISTINCT t) FROM contact_phones t
UNION ALL SELECT 'invoices', count(*), count(DISTINCT t) FROM invoices t
UNION ALL SELECT 'uploaded_sales', count(*), count(DISTINCT t) FROM uploaded_sales t
UNION ALL SELECT 'web_forms', count(*), count(DISTINCT t) FROM web_forms t
UNION ALL SELECT 'phone_calls', count(*), count(DISTINCT t) FROM phone_calls t
UNION ALL SELECT 'pro_campaigns', count(*), count(DISTINCT t) FROM pro_campaigns t
UNION ALL SELECT 'site_traffic', count(*), count(DISTINCT t) FROM site_traffic t
UNION ALL SELECT 'web_sessions', count(*), count(DISTINCT t) FROM web_sessions t
UNION ALL
SELECT name, count(feed), count(DISTINCT t) FILTER (feed IS NOT NULL)
FROM unnest(['search_final', 'search_recent', 'social_final', 'social_recent']) feeds(name)
LEFT JOIN ad_days t ON feed = name
GROUP BY name
UNION ALL
SELECT name, count(feed), count(DISTINCT t) FILTER (feed IS NOT NULL)
FROM unnest(['pro_final', 'pro_recent', 'pro_costs']) feeds(name)
LEFT JOIN pro_days t ON feed = name
GROUP BY name
