-- Numbered registry rows, with each list both as text and as its whole entries.
SELECT *,
    row_number() OVER () AS registry_row,
    coalesce(ledger_ids, alt_ledger_ids) AS ledgers,
    [trim(e, ' ') FOR e IN split(coalesce(ledger_ids, alt_ledger_ids), ',') IF trim(e, ' ') <> ''] AS ledger_entries,
    [trim(e, ' ') FOR e IN split(alt_ledger_ids, ',') IF trim(e, ' ') <> ''] AS alt_ledger_entries,
    [trim(e, ' ') FOR e IN split(call_accounts, ',') IF trim(e, ' ') <> ''] AS call_entries,
    [trim(e, ' ') FOR e IN split(billing_contacts, ',') IF trim(e, ' ') <> ''] AS billing_entries
FROM registry
