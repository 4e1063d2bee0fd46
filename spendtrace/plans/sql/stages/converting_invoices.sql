-- Lines that make a contact a customer.
FROM invoices WHERE source = 'Invoices' AND coalesce(status, '') IN ('PAID', 'AUTHORISED', '')
