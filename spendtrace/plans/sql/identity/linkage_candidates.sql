-- Each buyer that exact keys miss, with every earlier form or call that has an equal or a near phone or email.
-- A buyer without any has one row without a lead. This is the yardstick for `probabilistic_lead_linkage`.
WITH sold AS (
    SELECT tenant_id, 'ledger' AS path, 'contact' AS record_type, contact_id AS entity_id,
        first_invoice_date AS sale_date
    FROM {{converted_contacts}}
    UNION ALL
    SELECT tenant_id, 'upload', 'sale', sale_id, sale_date FROM uploaded_sales
), buyers AS (
    SELECT tenant_id, path, record_type, entity_id AS record_id, min(sold.sale_date) AS sale_date
    FROM sold SEMI JOIN {{unmatched_buyers}} USING (tenant_id, path, entity_id)
    GROUP BY ALL
), fields AS (
    SELECT tenant_id, 'form' AS record_type, lead_id AS record_id, lead_utc, caller AS phone FROM web_forms
    UNION ALL
    SELECT tenant_id, 'call', lead_id, lead_utc, caller
    FROM phone_calls JOIN (SELECT tenant_id, unnest(call_entries) AS account FROM {{registry_lists}}) USING (account)
    UNION ALL
    SELECT tenant_id, 'sale', sale_id, NULL, unnest([mobile, landline, other_phone]) FROM uploaded_sales
    UNION ALL
    SELECT tenant_id, 'contact', contact_id, NULL, unnest([phone_default, phone_direct, phone_mobile, phone_fax])
    FROM contact_phones
    JOIN (
        SELECT tenant_id, trim(unnest(string_split(concat_ws(',', ledger_ids, alt_ledger_ids), ','))) AS ledger_id
        FROM registry
    ) USING (ledger_id)
), clues AS (
    SELECT tenant_id, record_type, record_id, key_type, match_key FROM {{identity_keys}} WHERE key_type <> 'visitor'
    UNION
    SELECT tenant_id, record_type, record_id, 'ending', right(regexp_replace(phone, '[^0-9]', '', 'g'), 8) AS ending
    FROM fields
    WHERE length(ending) = 8
), leads AS (
    SELECT tenant_id, record_type, record_id,
        timezone('Australia/Melbourne', timezone('UTC', min(lead_utc)))::DATE AS day
    FROM fields SEMI JOIN {{identity_keys}} USING (tenant_id, record_type, record_id)
    GROUP BY ALL
), sought AS (
    SELECT buyers.*, key_type, match_key, key_type <> 'ending' AS is_equal FROM buyers NATURAL JOIN clues
    UNION ALL
    SELECT buyers.*, key_type, lead_email, false
    FROM buyers NATURAL JOIN clues
    JOIN {{near_email_matches}} AS typos ON typos.tenant_id = buyers.tenant_id AND buyer_email = match_key
), pairs AS (
    SELECT sought.tenant_id, path, sought.record_id, given.record_type AS lead_type, given.record_id AS lead_id,
        bool_or(is_equal) AS is_equal
    FROM sought JOIN (FROM leads NATURAL JOIN clues) AS given USING (tenant_id, key_type, match_key)
    WHERE day <= sale_date
    GROUP BY ALL
), sharing AS (
    SELECT DISTINCT tenant_id, record_type, record_id, true AS has_shared_key
    FROM clues SEMI JOIN {{shared_match_keys}} USING (tenant_id, key_type, match_key)
)
SELECT tenant_id, path, record_id AS entity_id, sale_date, has_shared_key, lead_type, lead_id, is_equal
FROM buyers
LEFT JOIN sharing USING (tenant_id, record_type, record_id)
LEFT JOIN pairs USING (tenant_id, path, record_id)
