-- The report over the rows dated before August 2022, beside the report over all rows.
WITH early_invoices AS (FROM invoices WHERE invoice_date < '2022-08-01'),
early_sales AS (FROM uploaded_sales WHERE sale_date < '2022-08-01'),
early_forms AS (FROM web_forms WHERE lead_utc < '2022-08-01'),
early_calls AS (FROM phone_calls WHERE lead_utc < '2022-08-01'),
early_ads AS (FROM ad_days WHERE ad_date < '2022-08-01'),
early_pro AS (SELECT * EXCLUDE (day) FROM {{dated_pro_days}} WHERE day < '2022-08-01'),
early_traffic AS (SELECT * EXCLUDE (day) FROM {{dated_traffic}} WHERE day < '2022-08-01'),
early_sessions AS (FROM web_sessions WHERE start_time < '2022-08-01'),
was AS (
    WITH invoices AS (FROM early_invoices), uploaded_sales AS (FROM early_sales),
    web_forms AS (FROM early_forms), phone_calls AS (FROM early_calls),
    ad_days AS (FROM early_ads), pro_days AS (FROM early_pro),
    site_traffic AS (FROM early_traffic), web_sessions AS (FROM early_sessions)
    FROM {{inline channel_roi_backfill}}
)
SELECT coalesce(o.month, n.month) AS month, coalesce(o.tenant_id, n.tenant_id) AS tenant_id,
    coalesce(o.last_touch, n.last_touch) AS last_touch, coalesce(o.method, n.method) AS method,
    CASE
        WHEN o.month IS NULL THEN 'insert'
        WHEN n.month IS NULL THEN 'delete'
        WHEN (o.revenue, o.conversions, o.cost) IS DISTINCT FROM (n.revenue, n.conversions, n.cost) THEN 'update'
        ELSE 'same'
    END AS change,
    o.revenue AS old_revenue, n.revenue AS new_revenue,
    o.conversions AS old_conversions, n.conversions AS new_conversions,
    o.cost AS old_cost, n.cost AS new_cost
FROM was o
FULL JOIN {{channel_roi_backfill}} n
    ON o.month = n.month AND o.tenant_id = n.tenant_id AND o.method = n.method
    AND o.last_touch IS NOT DISTINCT FROM n.last_touch
