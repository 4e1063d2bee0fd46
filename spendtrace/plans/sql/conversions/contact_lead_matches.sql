-- Every lead that matches a ledger contact no later than its first invoice.
WITH pairs AS (
    SELECT contact_id, first_invoice_date, l.*, if(method = 'Phone', 'call_phone', 'form_phone') AS match_kind
    FROM {{converted_contacts}}
    JOIN {{contact_phone_keys}} USING (ledger_id, contact_id)
    JOIN {{localize_leads}} l USING (tenant_id, phone)
    UNION ALL
    SELECT contact_id, first_invoice_date, l.*, 'form_email'
    FROM {{converted_contacts}} buyer
    JOIN {{localize_leads}} l
        ON l.tenant_id = buyer.tenant_id
        AND l.email = if({{normalize_emails}}, lower(trim(buyer.email, ' ')), buyer.email)
)
SELECT tenant_id, contact_id, first_invoice_date, match_kind, lead_id, phone, client_id, method, lead_utc,
    (first_invoice_date - lead_local::DATE)::INT AS days_to_sale
FROM pairs
WHERE days_to_sale >= 0
