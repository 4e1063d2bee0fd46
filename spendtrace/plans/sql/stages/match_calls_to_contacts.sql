-- Calls from a ledger contact's phone.
FROM {{contact_lead_matches}} WHERE match_kind = 'call_phone'
