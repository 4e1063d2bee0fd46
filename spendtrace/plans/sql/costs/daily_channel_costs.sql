-- Daily clicks and cost of every channel.
FROM {{ad_costs}} UNION ALL SELECT 'traffic', * FROM {{amortized_retainer_cost}}
