-- Lead identities from calls.
FROM {{lead_identities}} WHERE method = 'Phone'
