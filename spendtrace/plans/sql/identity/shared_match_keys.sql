-- Phones and emails of several contacts or many records.
SELECT tenant_id, key_type, match_key,
    count(*) FILTER (record_type = 'form') AS forms,
    count(*) FILTER (record_type = 'call') AS calls,
    count(*) FILTER (record_type = 'contact') AS contacts,
    count(*) FILTER (record_type = 'sale') AS uploads,
    (forms + calls) * (contacts + uploads) AS candidate_pairs
FROM {{identity_keys}}
WHERE key_type <> 'visitor'
GROUP BY tenant_id, key_type, match_key
HAVING contacts >= 2 OR count(*) >= 10
