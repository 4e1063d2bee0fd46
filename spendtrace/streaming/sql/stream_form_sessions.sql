-- Each form with its visitor's latest session in the half hour before it.
SELECT DISTINCT ON (tenant_id, lead_id, form.client_id, lead_utc)
    tenant_id, lead_id, form.client_id, lead_utc, start_time, channel AS session_channel
FROM {{cleaned_forms}} form
LEFT JOIN {{visitor_touches}} visit
    ON visit.client_id = form.client_id AND start_time BETWEEN lead_utc - INTERVAL 30 MINUTES AND lead_utc
WHERE lead_utc IS NOT NULL
ORDER BY start_time DESC, channel
