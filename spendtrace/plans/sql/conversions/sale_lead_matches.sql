-- Every lead identity that matches an uploaded sale no later than the sale.
WITH pairs AS (
    SELECT sale.*, l.* EXCLUDE (tenant_id), if(method = 'Phone', 'call_phone', 'form_phone') AS match_kind
    FROM {{sale_phone_keys}} sale JOIN {{lead_identities}} l ON l.tenant_id = sale.tenant_id AND phone = match_key
    UNION ALL
    SELECT sale.*, l.* EXCLUDE (tenant_id), 'form_email'
    FROM {{sale_email_keys}} sale JOIN {{lead_identities}} l ON l.tenant_id = sale.tenant_id AND email = match_key
)
SELECT tenant_id, sale_id, client_name, sale_date, revenue, match_kind, phone, client_id, method, lead_utc,
    (sale_date - lead_local::DATE)::INT AS days_to_sale
FROM pairs
WHERE days_to_sale >= 0
