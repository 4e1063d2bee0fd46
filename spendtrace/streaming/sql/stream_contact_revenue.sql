-- Each ledger contact's first invoice date, lifetime revenue and number of lines.
SELECT ledger_id, contact_id,
    min(invoice_date) FILTER (source = 'Invoices') AS first_invoice_date,
    sum(amount) FILTER (status IS NOT NULL) AS revenue,
    count(*) AS line_count
FROM invoices
WHERE source IN ('Invoices', 'Credit Notes') AND coalesce(status, '') IN ('PAID', 'AUTHORISED', '')
GROUP BY ALL
