-- Retainer lines under each registry row that holds the billed contact.
SELECT tenant_id, line.*
FROM {{retainer_invoices}} line
JOIN {{registry_lists}}
    ON if({{whole_account_ids}}, list_contains(billing_entries, contact_id), contains(billing_contacts, contact_id))
