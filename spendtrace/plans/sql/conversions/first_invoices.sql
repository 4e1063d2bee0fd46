-- When each ledger contact became a customer.
SELECT ledger_id, contact_id, min(invoice_date) AS first_invoice_date FROM {{converting_invoices}} GROUP BY ALL
