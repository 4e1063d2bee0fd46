-- Forms with a ledger contact's email.
FROM {{contact_lead_matches}} WHERE match_kind = 'form_email'
