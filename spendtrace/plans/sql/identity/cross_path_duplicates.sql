-- Converted uploaded sales that share a key with a converted contact.
SELECT sale.tenant_id, sale_id, min(customer.contact_id) AS contact_id,
    bool_or(ours.key_type = 'phone') AS by_phone, bool_or(ours.key_type = 'email') AS by_email, revenue
FROM {{upload_conversions}} sale
JOIN {{identity_keys}} ours ON ours.tenant_id = sale.tenant_id AND ours.record_id = sale_id
JOIN {{identity_keys}} theirs
    ON theirs.tenant_id = ours.tenant_id AND theirs.key_type = ours.key_type AND theirs.match_key = ours.match_key
JOIN {{first_lead_per_contact}} customer ON customer.tenant_id = sale.tenant_id AND contact_id = theirs.record_id
WHERE ours.record_type = 'sale' AND theirs.record_type = 'contact'
GROUP BY ALL
