-- Forms with a ledger contact's phone.
FROM {{contact_lead_matches}} WHERE match_kind = 'form_phone'
