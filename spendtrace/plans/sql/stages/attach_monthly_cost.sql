-- Each cohort's conversions and revenue beside its channel's cost.
SELECT tenant_id, month, last_touch, count(*) AS conversions, sum(revenue) AS revenue, cost
FROM {{attributed_conversions}} LEFT JOIN {{cohort_costs}} USING (tenant_id, month, last_touch)
GROUP BY ALL
