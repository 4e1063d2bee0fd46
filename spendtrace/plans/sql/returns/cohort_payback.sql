-- Each cohort's revenue by age in months, and whether it has covered the channel's cost.
WITH receipts AS (
    SELECT tenant_id, month, last_touch, invoice_date AS day, amount
    FROM {{attributed_conversions}} JOIN {{revenue_invoices}} ON path = 'ledger' AND contact_id = entity_id
    UNION ALL
    SELECT won.tenant_id, month, last_touch, sale_date, sale.revenue
    FROM {{attributed_conversions}} won
    JOIN {{upload_conversions}} sale
        ON path = 'upload' AND sale.tenant_id = won.tenant_id AND sale_id IS NOT DISTINCT FROM entity_id
),
aged AS (
    SELECT *, greatest(date_diff('month', month, day), 0) AS earned_at,
        max(earned_at) OVER (PARTITION BY tenant_id, month, last_touch) AS oldest
    FROM receipts
    WHERE day IS NOT NULL AND amount IS NOT NULL
),
grid AS (
    SELECT tenant_id, month, last_touch, age::INT AS age,
        sum(if(earned_at = age, amount, 0)) AS revenue, sum(if(earned_at <= age, amount, 0)) AS cumulative_revenue
    FROM (SELECT *, unnest(generate_series(0, oldest)) AS age FROM aged)
    GROUP BY ALL
)
SELECT *, cumulative_revenue::DECIMAL(38, 6) >= cost AS paid_back
FROM grid LEFT JOIN {{cohort_costs}} USING (tenant_id, month, last_touch)
