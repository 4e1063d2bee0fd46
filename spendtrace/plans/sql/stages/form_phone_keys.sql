-- Each form's typed number beside its key.
SELECT tenant_id, lead_id, caller, phone FROM {{cleaned_forms}}
