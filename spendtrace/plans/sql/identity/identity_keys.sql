-- Phone, email and visitor keys of all records, cleaned by the same rules.
WITH ledger_records AS (
    SELECT ledger_id, contact_id, []::VARCHAR[] AS phones, [email] AS emails FROM contacts
    UNION ALL
    SELECT ledger_id, contact_id, [phone_default, phone_direct, phone_mobile, phone_fax], [] FROM contact_phones
),
records AS (
    SELECT tenant_id, 'form' AS record_type, lead_id AS record_id, [caller] AS phones, [email] AS emails, client_id
    FROM web_forms
    UNION ALL
    SELECT tenant_id, 'sale', sale_id, [mobile, landline, other_phone], [email, other_email], NULL FROM uploaded_sales
    UNION ALL
    SELECT tenant_id, 'call', lead_id, [caller], [], client_id
    FROM phone_calls JOIN {{registry_lists}} ON list_contains(call_entries, account)
    UNION ALL
    SELECT tenant_id, 'contact', contact_id, phones, emails, NULL
    FROM ledger_records
    JOIN {{registry_lists}} ON list_contains(ledger_entries, ledger_id) OR list_contains(alt_ledger_entries, ledger_id)
),
keyed AS (
    SELECT tenant_id, record_type, record_id, 'phone' AS key_type,
        if(regexp_full_match(digits, '0*[23478].{8}'), '61' || right(digits, 9), digits) AS match_key
    FROM (SELECT *, regexp_replace(unnest(phones), '[^0-9]', '', 'g') AS digits FROM records)
    WHERE match_key LIKE '61_________'
    UNION
    SELECT tenant_id, record_type, record_id, 'email', lower(trim(email, ' ' || e'\t\n\f\r' || chr(11)))
    FROM (SELECT *, unnest(emails) AS email FROM records)
    WHERE email LIKE '%@%'
    UNION
    SELECT tenant_id, record_type, record_id, 'visitor', regexp_replace(client_id, 'GA1\.[0-9]\.', '', 'g') AS visitor
    FROM records
    WHERE visitor NOT IN ('', 'undefined')
)
FROM keyed WHERE tenant_id IS NOT NULL AND record_id IS NOT NULL
