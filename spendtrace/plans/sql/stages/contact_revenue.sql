-- Lifetime revenue per tenant and contact.
SELECT tenant_id, contact_id, sum(amount) AS base_revenue, repeat_factor,
    (sum(amount) * repeat_factor)::DECIMAL(38, 2) AS revenue
FROM {{repeat_factors}} customer JOIN {{revenue_invoices}} USING (contact_id)
WHERE NOT {{own_ledgers_only}} OR EXISTS (
    FROM {{registry_lists}} r
    WHERE r.tenant_id = customer.tenant_id
        AND if({{whole_account_ids}}, list_contains(ledger_entries, ledger_id), contains(ledgers, ledger_id))
)
GROUP BY tenant_id, contact_id, repeat_factor
