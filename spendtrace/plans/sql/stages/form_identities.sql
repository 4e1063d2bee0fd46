-- Lead identities from forms.
FROM {{lead_identities}} WHERE method <> 'Phone'
