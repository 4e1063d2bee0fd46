-- Each billed retainer beside what arrived in the daily costs.
WITH arrived AS (
    SELECT tenant_id, date_trunc('month', cost_date)::DATE AS month, sum(cost) AS cost
    FROM {{amortized_retainer_cost}}
    GROUP BY ALL
)
SELECT tenant_id, month, amount AS billed, coalesce(active_days, 0) AS active_days, coalesce(cost, 0) AS amortized,
    amount::DECIMAL(38, 6) - amortized AS difference, if(active_days > 0, 'spread', 'lost') AS status
FROM {{monthly_retainers}}
LEFT JOIN {{organic_active_days}} USING (tenant_id, month)
LEFT JOIN arrived USING (tenant_id, month)
WHERE amount IS NOT NULL
