-- Each contact's reported revenue, split by whose ledger it is in and by status.
WITH lines AS (
    SELECT winner.tenant_id, contact_id, amount, status, status IN ('PAID', 'AUTHORISED', '') AS booked,
        EXISTS (
            FROM {{registry_lists}} r WHERE r.tenant_id = winner.tenant_id AND list_contains(ledger_entries, ledger_id)
        ) AS own
    FROM {{first_lead_per_contact}} winner JOIN invoices USING (contact_id)
    WHERE source IN ('Invoices', 'Credit Notes')
)
SELECT tenant_id, contact_id, revenue AS reported_revenue, repeat_factor,
    coalesce(sum(amount) FILTER (booked AND NOT own), 0) AS foreign_revenue,
    coalesce(sum(amount) FILTER (own AND status IS NULL), 0) AS null_status_revenue,
    coalesce(sum(amount) FILTER (own AND (booked OR status IS NULL)), 0) AS corrected_revenue
FROM {{ledger_conversions}}
JOIN {{repeat_factors}} USING (tenant_id, contact_id)
LEFT JOIN lines USING (tenant_id, contact_id)
GROUP BY ALL
