-- The reports that the star schema refuses, with the first reason.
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
complete AS (SELECT * FROM daily_inventory WHERE COLUMNS(*) IS NOT NULL),
judged AS (
    SELECT report_id, stock_date, warehouse_id, product_id,
        CASE
            WHEN report_id NOT IN (SELECT report_id FROM complete) THEN 'null_value'
            WHEN quarter_label NOT IN (SELECT quarter_label FROM targets) THEN 'unknown_quarter'
            WHEN warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'unknown_warehouse'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN warehouse_id NOT IN (FROM good_sites) THEN 'rejected_warehouse'
            WHEN product_id NOT IN (FROM good_products) THEN 'rejected_product'
        END AS reason
    FROM daily_inventory
)
SELECT * FROM judged WHERE reason IS NOT NULL
