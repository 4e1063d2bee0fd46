-- The earliest match of each tenant's contact.
SELECT DISTINCT ON (tenant_id, contact_id) tenant_id, contact_id, lead_id, lead_utc, client_id, method, days_to_sale
FROM {{contact_lead_matches}}
ORDER BY lead_utc, method, lead_id, client_id, days_to_sale
