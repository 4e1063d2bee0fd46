-- Conversions and revenue per channel under four rule-based models.
WITH shares AS (
    SELECT *,
        CASE
            WHEN model = 'first' THEN (step = 1)::DOUBLE
            WHEN model = 'last' THEN (step = steps)::DOUBLE
            WHEN model = 'linear' OR steps <= 2 THEN 1 / steps
            WHEN step IN (1, steps) THEN 0.4
            ELSE 0.2::DOUBLE / (steps - 2)
        END AS part
    FROM {{conversion_touches}}, unnest(['first', 'last', 'linear', 'position']) models(model)
)
SELECT tenant_id, month, model, channel, sum(part) AS conversions, sum(part * coalesce(revenue, 0)) AS revenue
FROM shares
WHERE part > 0
GROUP BY ALL
