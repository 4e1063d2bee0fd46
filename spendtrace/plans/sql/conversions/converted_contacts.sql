-- Invoiced contacts under their tenants.
SELECT tenant_id, ledger_id, contact_id, email, first_invoice_date
FROM {{owned_contacts}} JOIN {{first_invoices}} USING (ledger_id, contact_id)
