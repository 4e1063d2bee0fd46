-- The first contact of each phone, email, method and visitor.
SELECT tenant_id, phone, email, method, client_id,
    count(*) AS leads, min(lead_utc) AS lead_utc, arg_min(lead_local, lead_utc) AS lead_local
FROM {{localize_leads}}
GROUP BY ALL
