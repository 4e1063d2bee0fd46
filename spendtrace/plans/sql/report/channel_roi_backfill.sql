-- The report for every lead month.
SELECT month, tenant_id, last_touch, method,
    sum(revenue) AS revenue,
    count(*) AS conversions,
    any_value(cost) AS cost,
    sum(revenue)::DOUBLE / nullif(any_value(cost), 0) AS roi,
    count(DISTINCT tenant_id) AS distinct_businesses,
    count(DISTINCT client_id) AS distinct_customers
FROM {{attributed_conversions}}
LEFT JOIN {{cohort_costs}} USING (tenant_id, month, last_touch)
GROUP BY month, tenant_id, last_touch, method
