-- Each form's name beside its method.
SELECT tenant_id, lead_id, form_name, method FROM {{cleaned_forms}}
