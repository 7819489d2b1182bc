-- Repeated and conflicting business keys per table.
WITH keys(table_name, copies, variants) AS (
    SELECT 'warehouses', count(*), count(DISTINCT t)
    FROM warehouses t
    GROUP BY warehouse_id
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT t)
    FROM products t
    GROUP BY product_id
    UNION ALL
    SELECT 'quarterly_deployments', count(*), count(DISTINCT t)
    FROM quarterly_deployments t
    GROUP BY family_id, quarter_name, cal_year
    UNION ALL
    SELECT 'daily_inventory', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (report_id, reported_at) FROM daily_inventory) t
    GROUP BY stock_date, warehouse_id, product_id
    UNION ALL
    SELECT 'inventory_corrections', count(*), count(DISTINCT t)
    FROM inventory_corrections t
    GROUP BY correction_id
    UNION ALL
    SELECT 'stock_movements', count(*), count(DISTINCT t)
    FROM stock_movements t
    GROUP BY movement_id
    UNION ALL
    SELECT 'product_costs', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (cost_id) FROM product_costs) t
    GROUP BY product_id, valid_from
),
names(table_name) AS (
    VALUES ('warehouses'), ('products'), ('quarterly_deployments'), ('daily_inventory'),
        ('inventory_corrections'), ('stock_movements'), ('product_costs')
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM names LEFT JOIN keys USING (table_name)
GROUP BY table_name
