-- Values that are too wide for the star schema's columns.
WITH limits(table_name, column_name, allowed_width) AS (
    VALUES
        ('warehouses', 'warehouse_id', 10),
        ('warehouses', 'warehouse_name', 100),
        ('warehouses', 'state_name', 50),
        ('warehouses', 'country', 50),
        ('warehouses', 'primary_product', 50),
        ('warehouses', 'status', 20),
        ('warehouses', 'capacity_gwh', 8),
        ('products', 'product_id', 10),
        ('products', 'product_name', 50),
        ('products', 'product_type', 20),
        ('products', 'capacity_kwh', 8),
        ('products', 'unit_weight_tons', 7),
        ('quarterly_deployments', 'quarter_name', 5),
        ('quarterly_deployments', 'total_gwh', 8),
        ('daily_inventory', 'quarter_label', 10),
        ('daily_inventory', 'warehouse_id', 10),
        ('daily_inventory', 'product_id', 10),
        ('daily_inventory', 'capacity_utilization_pct', 4)
),
cells AS (
    SELECT 'warehouses' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouses)
    UNPIVOT (text FOR column_name IN (*))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT (text FOR column_name IN (*))
    UNION ALL
    SELECT 'quarterly_deployments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM quarterly_deployments)
    UNPIVOT (text FOR column_name IN (*))
    UNION ALL
    SELECT 'daily_inventory' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_inventory)
    UNPIVOT (text FOR column_name IN (*))
),
widths AS (
    SELECT table_name, column_name,
        regexp_matches(column_name, '_(gwh|kwh|tons|pct)$') AS is_number,
        if(is_number, greatest(length(split_part(ltrim(text, '-'), '.', 1)), 1), length(text))
            AS width
    FROM cells
)
SELECT table_name, column_name, allowed_width,
    count(*) FILTER (width > allowed_width) AS too_wide_rows, max(width)::INTEGER AS greatest_width
FROM limits LEFT JOIN widths USING (table_name, column_name)
GROUP BY ALL
