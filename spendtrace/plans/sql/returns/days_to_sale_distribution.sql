-- Days from lead to sale per tenant, last touch and method.
SELECT tenant_id, last_touch, method, count(*) AS conversions, count(*) FILTER (days_to_sale = 0) AS same_day,
    avg(days_to_sale) AS mean_days,
    list_sort(list(days_to_sale))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days_to_sale))[(9 * count(*) + 9) // 10] AS p90_days,
    max(days_to_sale) AS max_days
FROM {{attributed_conversions}}
GROUP BY ALL
