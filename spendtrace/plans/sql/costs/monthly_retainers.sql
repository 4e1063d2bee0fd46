-- The retainer billed per tenant and month.
SELECT tenant_id, date_trunc('month', invoice_date)::DATE AS month, sum(amount) AS amount
FROM {{tenant_retainers}}
GROUP BY ALL
