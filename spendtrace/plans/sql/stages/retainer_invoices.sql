-- The agency's approved retainer lines.
FROM invoices
WHERE ledger_id = 'AGENCY' AND status IN ('PAID', 'AUTHORISED') AND regexp_full_match(product_code, 'SEO-[1-6]')
