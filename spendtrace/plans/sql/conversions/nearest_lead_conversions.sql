-- The latest match of each buyer within 90 days.
WITH matches AS (
    SELECT 'ledger' AS path, tenant_id, contact_id AS entity_id, lead_id, lead_utc, client_id, method, days_to_sale
    FROM {{contact_lead_matches}}
    UNION ALL
    SELECT 'upload', tenant_id, sale_id, lead_id, lead_utc, client_id, method, (sale_date - lead_local::DATE)::INT
    FROM {{sale_match_keys}} JOIN {{localize_leads}} USING (tenant_id)
    WHERE match_key = if(key_type = 'phone', phone, email)
)
SELECT DISTINCT ON (path, tenant_id, entity_id) *
FROM matches
WHERE days_to_sale BETWEEN 0 AND 90
ORDER BY lead_utc DESC, method, lead_id, client_id, days_to_sale
