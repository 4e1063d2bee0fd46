-- Conversions of both paths under their lead's month.
SELECT path, tenant_id, entity_id, client_id, method, lead_utc,
    date_trunc('month', timezone('Australia/Melbourne', timezone('UTC', lead_utc)))::DATE AS month,
    days_to_sale, revenue
FROM (
    SELECT *, 'ledger' AS path, contact_id AS entity_id FROM {{ledger_conversions}}
    UNION ALL BY NAME
    SELECT *, 'upload' AS path, sale_id AS entity_id FROM {{upload_conversions}}
)
