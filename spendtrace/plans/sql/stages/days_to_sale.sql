-- Each conversion's lead date and sale date, and the days between them.
SELECT path, tenant_id, entity_id, timezone('Australia/Melbourne', timezone('UTC', lead_utc))::DATE AS lead_date,
    lead_date + days_to_sale AS sale_date, days_to_sale
FROM {{conversions}}
