-- Sale ids with several dates or amounts, and the version that the report counts.
WITH conflicts AS (
    SELECT tenant_id, sale_id, count(*) AS uploads, count(DISTINCT (sale_date, revenue)) AS versions,
        min(revenue) AS lowest_revenue, max(revenue) AS highest_revenue
    FROM uploaded_sales
    WHERE tenant_id IS NOT NULL AND sale_id IS NOT NULL
    GROUP BY ALL
)
SELECT conflicts.*, sale_date AS reported_date, revenue AS reported_revenue
FROM conflicts LEFT JOIN {{upload_conversions}} USING (tenant_id, sale_id)
WHERE versions > 1
