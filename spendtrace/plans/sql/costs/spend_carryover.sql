-- Daily ad cost on a full calendar, and the sum of all earlier cost at 0.7 to the power of its age.
WITH spent AS (
    SELECT tenant_id, channel, cost_date AS spent_on, sum(cost) AS spend
    FROM {{ad_costs}}
    WHERE tenant_id IS NOT NULL AND cost_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT tenant_id, unnest(generate_series(opens, closes, INTERVAL 1 DAY))::DATE AS cost_date
    FROM (SELECT tenant_id, min(spent_on) AS opens, max(spent_on) AS closes FROM spent GROUP BY ALL)
)
SELECT tenant_id, channel, cost_date,
    coalesce(sum(spend) FILTER (spent_on = cost_date), 0) AS cost,
    coalesce(sum(if(spent_on <= cost_date, spend::DOUBLE * pow(0.7, cost_date - spent_on), 0)), 0) AS carried
FROM calendar JOIN spent USING (tenant_id)
GROUP BY ALL
