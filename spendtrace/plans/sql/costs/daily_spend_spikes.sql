-- Days that cost over three times the median of the 28 days before.
WITH days AS (
    SELECT tenant_id, channel, cost_date, sum(cost) AS cost FROM {{ad_costs}} WHERE cost IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT today.*, count(*) AS history_days, list(past.cost ORDER BY past.cost)[(count(*) + 1) // 2] AS usual_cost
    FROM days today JOIN days past USING (tenant_id, channel)
    WHERE today.cost_date - past.cost_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, cost::DOUBLE / usual_cost AS ratio
FROM compared
WHERE history_days >= 7 AND usual_cost > 0 AND cost > 3 * usual_cost
