-- Each enquirer with touches: whether they bought, and their channels in the order of first touch.
WITH stops AS (
    SELECT tenant_id, phone, sale_date IS NOT NULL AS won, channel, min(start_time) AS reached
    FROM {{enquirer_outcomes}} JOIN {{visitor_touches}} USING (client_id)
    WHERE start_time BETWEEN lead_utc - INTERVAL 720 HOURS AND lead_utc
    GROUP BY ALL
)
SELECT tenant_id, phone, won, list(channel ORDER BY reached, channel) AS route FROM stops GROUP BY ALL
