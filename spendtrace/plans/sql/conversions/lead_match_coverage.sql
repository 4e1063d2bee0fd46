-- How many buyers have a match, by kind.
WITH sightings AS (
    SELECT tenant_id, 'ledger' AS path, contact_id AS buyer, NULL AS match_kind FROM {{converted_contacts}}
    UNION SELECT tenant_id, 'upload', sale_id, NULL FROM uploaded_sales
    UNION SELECT tenant_id, 'ledger', contact_id, match_kind FROM {{contact_lead_matches}}
    UNION SELECT tenant_id, 'upload', sale_id, match_kind FROM {{sale_lead_matches}}
)
SELECT tenant_id, path,
    count(*) FILTER (match_kind IS NULL) AS buyers,
    count(DISTINCT [buyer]) FILTER (match_kind IS NOT NULL) AS matched,
    count(*) FILTER (match_kind = 'call_phone') AS by_call_phone,
    count(*) FILTER (match_kind = 'form_phone') AS by_form_phone,
    count(*) FILTER (match_kind = 'form_email') AS by_form_email,
    matched / buyers AS match_rate
FROM sightings
WHERE tenant_id IS NOT NULL
GROUP BY tenant_id, path
