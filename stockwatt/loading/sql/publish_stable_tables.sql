-- The rows that an outside reader finds under each of the five names.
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
fact AS (
    SELECT * FROM (SELECT * FROM daily_inventory WHERE COLUMNS(*) IS NOT NULL)
    SEMI JOIN good_sites USING (warehouse_id)
    SEMI JOIN good_products USING (product_id)
    SEMI JOIN targets USING (quarter_label)
)
SELECT 'fact_daily_inventory' AS table_name, 'ALL' AS period, count(*) AS row_count,
    coalesce(sum(units_shipped), 0)::BIGINT AS units_shipped
FROM fact
UNION ALL
SELECT 'fact_daily_inventory', 'Q' || quarter(stock_date) || ' ' || year(stock_date), count(*),
    sum(units_shipped)::BIGINT
FROM fact GROUP BY ALL
UNION ALL SELECT 'dim_warehouse', 'ALL', count(*), NULL FROM good_sites
UNION ALL SELECT 'dim_product', 'ALL', count(*), NULL FROM good_products
UNION ALL SELECT 'dim_quarterly_targets', 'ALL', count(*), NULL FROM targets
UNION ALL SELECT 'dim_date', 'ALL', count(DISTINCT stock_date), NULL FROM daily_inventory
