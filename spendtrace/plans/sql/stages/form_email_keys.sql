-- Each form's email as it is matched.
SELECT tenant_id, lead_id, email FROM {{cleaned_forms}}
