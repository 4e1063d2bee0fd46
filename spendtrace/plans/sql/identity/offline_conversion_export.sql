-- The buyers that ads brought, once for each hashed phone and email.
SELECT conversion.tenant_id, last_touch AS channel, path, entity_id,
    timezone('Australia/Melbourne', timezone('UTC', lead_utc))::DATE + days_to_sale AS conversion_date,
    revenue, key_type, sha256(if(key_type = 'phone', '+', '') || match_key) AS hashed_key
FROM {{attributed_conversions}} conversion
JOIN {{identity_keys}} held
    ON held.tenant_id = conversion.tenant_id AND record_id = entity_id
    AND record_type = if(path = 'ledger', 'contact', 'sale')
WHERE revenue > 0 AND last_touch IN ('Google Ads', 'Facebook Ads', 'LinkedIn') AND key_type IN ('phone', 'email')
