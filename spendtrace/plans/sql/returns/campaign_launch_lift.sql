-- Leads in the fortnights around each campaign's launch, against the tenants that launched nothing then.
WITH launches AS MATERIALIZED (
    SELECT tenant_id, channel, campaign_id, min(cost_date) AS launch_date
    FROM (FROM {{search_daily_cost}} UNION ALL FROM {{social_daily_cost}} UNION ALL FROM {{pro_daily_cost}})
    WHERE cost > 0 AND tenant_id IS NOT NULL AND campaign_id IS NOT NULL AND cost_date IS NOT NULL
    GROUP BY ALL
), nearby AS (
    SELECT mine.*, lead.tenant_id = mine.tenant_id AS is_own, lead_local::DATE < mine.launch_date AS is_before,
        NOT EXISTS (
            FROM launches other
            WHERE other.tenant_id = lead.tenant_id AND other.launch_date - mine.launch_date BETWEEN -14 AND 13
        ) AS is_control
    FROM launches mine
    LEFT JOIN (FROM {{lead_identities}} WHERE tenant_id IS NOT NULL) lead
        ON lead_local::DATE BETWEEN mine.launch_date - 14 AND mine.launch_date + 13
), counted AS (
    SELECT tenant_id, channel, campaign_id, launch_date,
        count(*) FILTER (is_own AND is_before) AS leads_before,
        count(*) FILTER (is_own AND NOT is_before) AS leads_after,
        count(*) FILTER (is_control AND is_before) AS control_before,
        count(*) FILTER (is_control AND NOT is_before) AS control_after
    FROM nearby GROUP BY ALL
)
SELECT *,
    (
        SELECT count(*) - 1 FROM launches other
        WHERE other.tenant_id = counted.tenant_id AND other.launch_date - counted.launch_date BETWEEN -14 AND 13
    ) AS other_launches,
    leads_after - leads_before * control_after / nullif(control_before, 0) AS extra_leads
FROM counted
