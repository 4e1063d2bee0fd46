-- Each month's return beside that of the month before, of the last three and of all so far.
WITH months AS (
    SELECT tenant_id, channel, month, revenue, cost, roi FROM {{roi_rollup}} WHERE level = 'tenant_channel'
),
history AS (
    SELECT this.*, past.revenue AS earned, past.cost AS spent, date_diff('month', past.month, this.month) AS age
    FROM months this JOIN months past USING (tenant_id, channel)
    WHERE past.month <= this.month
)
SELECT tenant_id, channel, month, revenue, cost, roi,
    (sum(earned) FILTER (age = 1))::DOUBLE / nullif(sum(spent) FILTER (age = 1), 0) AS previous_roi,
    (sum(earned) FILTER (age <= 2))::DOUBLE / nullif(sum(spent) FILTER (age <= 2), 0) AS trailing_roi,
    sum(earned)::DOUBLE / nullif(sum(spent), 0) AS cumulative_roi
FROM history
GROUP BY ALL
