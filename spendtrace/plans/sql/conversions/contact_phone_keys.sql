-- Distinct phone keys of ledger contacts.
SELECT DISTINCT ledger_id, contact_id,
    if(regexp_full_match(value, ' *\+?0*[23478][0-9]{8} *'), '61' || right(rtrim(value, ' '), 9), value) AS phone
FROM {{drop_blank_keys}}
