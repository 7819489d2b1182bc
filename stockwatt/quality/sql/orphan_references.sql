-- Ids and labels in the reports that no dimension knows, with a likely repair.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
),
known(name, value) AS (
    SELECT 'warehouse_id', warehouse_id FROM warehouses
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'quarter_label', quarter_label FROM targets
),
used AS (
    SELECT unnest(['warehouse_id', 'product_id', 'quarter_label']) AS column_name,
        unnest([warehouse_id, product_id, quarter_label]) AS orphan_value, stock_date
    FROM daily_inventory
),
orphans AS (
    SELECT column_name, orphan_value, count(*) AS report_count, min(stock_date) AS first_date,
        max(stock_date) AS last_date
    FROM used ANTI JOIN known ON name = column_name AND value = orphan_value
    WHERE orphan_value IS NOT NULL
    GROUP BY ALL
)
SELECT orphans.*, value AS likely_value
FROM orphans LEFT JOIN known ON name = column_name AND value = translate(
    trim(orphan_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
)
