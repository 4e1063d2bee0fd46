-- Each form's visitor id without the cookie prefix.
SELECT tenant_id, lead_id, client_id FROM {{cleaned_forms}}
