-- The Kaplan-Meier share of enquirers who have bought, as observed on 31 October 2022.
WITH observed AS (
    SELECT tenant_id, method, coalesce(sale_date <= '2022-10-31', false) AS bought,
        if(bought, days_to_sale, DATE '2022-10-31' - lead_date)::INT AS duration
    FROM {{enquirer_outcomes}}
    WHERE lead_date <= '2022-10-31'
),
steps AS (
    SELECT tenant_id, method, days, count(*) AS at_risk, count(*) FILTER (bought AND duration = days) AS buyers
    FROM (SELECT DISTINCT tenant_id, method, duration AS days FROM observed WHERE bought)
    JOIN observed USING (tenant_id, method)
    WHERE duration >= days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - buyers / at_risk) OVER (PARTITION BY tenant_id, method ORDER BY days) AS converted_share
FROM steps
