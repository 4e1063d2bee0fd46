-- The earliest match of each tenant's uploaded sale.
SELECT DISTINCT ON (tenant_id, sale_id)
    tenant_id, sale_id, client_name, sale_date, revenue, lead_utc, client_id, method, days_to_sale
FROM {{sale_lead_matches}}
ORDER BY lead_utc, method, client_id, sale_date, client_name, revenue
