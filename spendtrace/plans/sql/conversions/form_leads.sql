-- The earliest record of each cleaned form submission.
SELECT tenant_id, lead_id, phone, email, method, client_id,
    min(lead_utc) AS lead_utc,
    timezone('Australia/Melbourne', timezone('UTC', min(lead_utc))) AS lead_local
FROM {{cleaned_forms}}
WHERE phone IS NOT NULL OR {{keep_forms_without_phone}}
GROUP BY ALL
