-- Contacts under each registry row that holds their ledger.
SELECT * EXCLUDE (registry_row) FROM {{owned_contacts}}
