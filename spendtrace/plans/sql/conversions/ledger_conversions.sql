-- Each contact's lifetime revenue under its earliest lead.
SELECT winner.*, revenue
FROM {{first_lead_per_contact}} winner LEFT JOIN {{contact_revenue}} USING (tenant_id, contact_id)
