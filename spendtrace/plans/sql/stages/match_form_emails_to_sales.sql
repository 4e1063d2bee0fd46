-- Form identities with an uploaded sale's email.
FROM {{sale_lead_matches}} WHERE match_kind = 'form_email'
