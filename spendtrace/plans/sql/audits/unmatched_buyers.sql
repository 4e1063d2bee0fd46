-- Buyers without a matching lead, and why.
WITH held AS (
    SELECT 'ledger' AS path, tenant_id, contact_id AS entity_id, first_invoice_date AS sold, 'email' AS key_type,
        email AS match_key
    FROM {{converted_contacts}}
    UNION ALL
    SELECT 'ledger', tenant_id, contact_id, first_invoice_date, 'phone', phone
    FROM {{converted_contacts}} JOIN {{contact_phone_keys}} USING (ledger_id, contact_id)
    UNION ALL SELECT 'upload', tenant_id, sale_id, sale_date, key_type, match_key FROM {{sale_match_keys}}
    UNION ALL SELECT 'upload', tenant_id, sale_id, sale_date, NULL, NULL FROM uploaded_sales
),
offered AS (
    SELECT tenant_id, 'phone' AS key_type, phone AS match_key, lead_local FROM {{localize_leads}}
    UNION ALL SELECT tenant_id, 'email', email, lead_local FROM {{localize_leads}}
)
SELECT path, tenant_id, entity_id, max(sold) AS sale_date, min(lead_local)::DATE AS lead_date,
    CASE
        WHEN count(match_key) = 0 THEN 'no_key'
        WHEN lead_date IS NULL THEN 'no_lead'
        WHEN sale_date IS NULL THEN 'undated_sale'
        ELSE 'lead_after_sale'
    END AS reason
FROM held LEFT JOIN offered USING (tenant_id, key_type, match_key)
WHERE tenant_id IS NOT NULL AND NOT EXISTS (
    FROM {{conversions}} won
    WHERE won.path = held.path AND won.tenant_id = held.tenant_id AND won.entity_id IS NOT DISTINCT FROM held.entity_id
)
GROUP BY path, tenant_id, entity_id
