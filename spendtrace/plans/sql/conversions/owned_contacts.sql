-- Every pair of a contact row and a registry row that holds its ledger.
SELECT registry_row, tenant_id, ledger_id, contact_id, email
FROM contacts
JOIN {{registry_lists}}
    ON if({{whole_account_ids}}, list_contains(ledger_entries, ledger_id), contains(ledgers, ledger_id))
