-- Days with organic traffic per tenant and month.
SELECT tenant_id, date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS active_days
FROM {{dated_traffic}} JOIN registry ON traffic_profile = profile
WHERE medium = 'organic' AND day IS NOT NULL
GROUP BY ALL
