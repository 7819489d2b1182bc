-- The rows that each table of the star schema takes and refuses.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
),
good_sites AS (
    SELECT warehouse_id FROM warehouses
    WHERE COLUMNS(*) IS NOT NULL AND length(warehouse_id) <= 10 AND length(warehouse_name) <= 100
        AND length(status) <= 20
        AND greatest(length(state_name), length(country), length(primary_product)) <= 50
),
good_products AS (
    SELECT product_id FROM products
    WHERE COLUMNS(* EXCLUDE (family_id, plan_share)) IS NOT NULL AND length(product_id) <= 10
        AND length(product_name) <= 50 AND length(product_type) <= 20
),
complete AS (SELECT * FROM daily_inventory WHERE COLUMNS(*) IS NOT NULL)
SELECT 'dim_warehouse' AS table_name, count(*) AS loaded_rows,
    (SELECT count(*) FROM warehouses) - count(*) AS rejected_rows
FROM good_sites
UNION ALL
SELECT 'dim_product', count(*), (SELECT count(*) FROM products) - count(*) FROM good_products
UNION ALL
SELECT 'dim_quarterly_targets', (SELECT count(*) FROM targets), count(*)
FROM quarterly_deployments WHERE total_gwh IS NULL OR quarter_name NOT IN ('Q1', 'Q2', 'Q3', 'Q4')
UNION ALL
SELECT 'dim_date', count(DISTINCT stock_date), 0 FROM daily_inventory
UNION ALL
SELECT 'fact_daily_inventory', count(*), (SELECT count(*) FROM daily_inventory) - count(*)
FROM complete
JOIN good_sites USING (warehouse_id)
JOIN good_products USING (product_id)
JOIN targets USING (quarter_label)
