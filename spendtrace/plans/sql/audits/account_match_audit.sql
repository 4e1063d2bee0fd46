-- How many tenants each outside account reaches, and how many list it.
WITH claims AS (
    SELECT 'ledger' AS kind, tenant_id, ledgers AS listing, ledger_entries AS entries FROM {{registry_lists}}
    UNION ALL SELECT 'call', tenant_id, call_accounts, call_entries FROM {{registry_lists}}
    UNION ALL SELECT 'billing', tenant_id, billing_contacts, billing_entries FROM {{registry_lists}}
    UNION ALL SELECT 'search', tenant_id, NULL, [search_account] FROM registry
    UNION ALL SELECT 'social', tenant_id, NULL, [social_account] FROM registry
    UNION ALL SELECT 'pro', tenant_id, NULL, [pro_account] FROM registry
    UNION ALL SELECT 'traffic', tenant_id, NULL, [traffic_profile] FROM registry
)
SELECT kind, account AS account_id, row_count,
    count(DISTINCT tenant_id) FILTER (contains(listing, account) OR list_contains(entries, account)) AS matched_tenants,
    count(DISTINCT tenant_id) FILTER (list_contains(entries, account)) AS listed_tenants,
    CASE
        WHEN matched_tenants = 0 THEN 'unmapped'
        WHEN matched_tenants > listed_tenants THEN 'false_match'
        WHEN matched_tenants > 1 THEN 'shared'
        ELSE 'ok'
    END AS verdict
FROM {{clean_account_ids}} LEFT JOIN claims USING (kind)
GROUP BY kind, account, row_count
