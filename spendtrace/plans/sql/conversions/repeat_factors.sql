-- How many times each tenant's contact is counted: per registry row, its contact and phone rows, or once.
WITH phone_rows AS (SELECT ledger_id, contact_id, count(*) AS phones FROM contact_phones GROUP BY ALL),
weights AS (
    SELECT registry_row, contact_id, sum(coalesce(phones, 1)) AS weight
    FROM {{owned_contacts}} LEFT JOIN phone_rows USING (ledger_id, contact_id)
    GROUP BY ALL
)
SELECT tenant_id, contact_id, if({{count_revenue_once}}, 1, sum(coalesce(weight, 1)))::BIGINT AS repeat_factor
FROM (SELECT DISTINCT tenant_id, contact_id FROM {{owned_contacts}})
JOIN {{registry_lists}} USING (tenant_id)
LEFT JOIN weights USING (registry_row, contact_id)
GROUP BY ALL
