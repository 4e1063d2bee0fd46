-- Lines that earn revenue.
FROM invoices
WHERE source IN ('Invoices', 'Credit Notes')
    AND coalesce(status IN ('PAID', 'AUTHORISED', ''), {{count_null_status}})
