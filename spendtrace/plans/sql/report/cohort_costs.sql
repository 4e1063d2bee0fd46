-- Monthly cost under the name by which conversions look it up.
SELECT tenant_id, month, channel AS last_touch, cost FROM {{monthly_channel_costs}}
