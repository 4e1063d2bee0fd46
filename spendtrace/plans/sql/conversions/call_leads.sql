-- The earliest record of each identified call, under its tenants.
SELECT tenant_id, lead_id, caller AS phone, client_id, 'Phone' AS method,
    min(lead_utc) AS lead_utc,
    timezone('Australia/Melbourne', timezone('UTC', min(lead_utc))) AS lead_local
FROM {{identified_calls}}
JOIN {{registry_lists}}
    ON if({{whole_account_ids}}, list_contains(call_entries, account), contains(call_accounts, account))
GROUP BY tenant_id, lead_id, caller, client_id
