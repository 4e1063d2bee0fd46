-- Daily costs with the month to which they are booked.
SELECT *, date_trunc('month', cost_date)::DATE AS month FROM {{daily_channel_costs}}
