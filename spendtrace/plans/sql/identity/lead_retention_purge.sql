-- Every form and call, without its personal values if it is old and its enquirer matched no sale.
WITH buying AS (
    SELECT tenant_id, phone FROM {{contact_lead_matches}} UNION SELECT tenant_id, phone FROM {{sale_lead_matches}}
), buying_senders AS (
    SELECT DISTINCT 'form' AS lead_type, tenant_id AS owner, caller
    FROM {{cleaned_forms}} JOIN buying USING (tenant_id, phone)
    UNION
    SELECT 'call', account, caller
    FROM {{identified_calls}} AS calls
    JOIN {{registry_lists}} AS lists
        ON if({{whole_account_ids}}, list_contains(call_entries, account), contains(call_accounts, account))
    JOIN buying ON buying.tenant_id = lists.tenant_id AND buying.phone = calls.caller
), judged AS (
    SELECT enquiries.*, coalesce(lead_utc < TIMESTAMP '2022-05-01', true) AND buying_senders.caller IS NULL AS erased
    FROM (
        SELECT 'form' AS lead_type, tenant_id AS owner, lead_id, lead_utc, caller, email, client_id FROM web_forms
        UNION ALL
        SELECT 'call', account, lead_id, lead_utc, caller, NULL, client_id FROM phone_calls
    ) AS enquiries
    LEFT JOIN buying_senders USING (lead_type, owner, caller)
)
SELECT * REPLACE (
    if(erased, NULL, caller) AS caller, if(erased, NULL, email) AS email, if(erased, NULL, client_id) AS client_id
)
FROM judged
