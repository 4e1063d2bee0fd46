-- Everyone who enquired, with their first lead and first matched sale.
WITH openers AS (
    SELECT DISTINCT ON (tenant_id, phone) tenant_id, phone, method, client_id, lead_utc, lead_local::DATE AS lead_date
    FROM {{lead_identities}}
    WHERE tenant_id IS NOT NULL AND lead_utc IS NOT NULL
    ORDER BY lead_utc, method, client_id
),
purchases AS (
    SELECT tenant_id, phone, min(sale_date) AS sale_date
    FROM (
        SELECT tenant_id, phone, sale_date FROM {{sale_lead_matches}}
        UNION ALL SELECT tenant_id, phone, first_invoice_date FROM {{contact_lead_matches}}
    )
    GROUP BY ALL
)
SELECT openers.*, last_touch, sale_date, (sale_date - lead_date)::INT AS days_to_sale
FROM openers LEFT JOIN {{visitor_last_touch}} USING (client_id) LEFT JOIN purchases USING (tenant_id, phone)
