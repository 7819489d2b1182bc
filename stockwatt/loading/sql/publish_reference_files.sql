-- Every cell of the three master lists as text.
SELECT 'warehouses' AS table_name, record_key, column_name, cell_text
FROM (
    SELECT warehouse_id AS record_key, COLUMNS(*)::VARCHAR
    FROM warehouses
) UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (record_key)))
UNION ALL
SELECT 'products' AS table_name, record_key, column_name, cell_text
FROM (
    SELECT product_id AS record_key, COLUMNS(*)::VARCHAR
    FROM products
) UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (record_key)))
UNION ALL
SELECT 'quarterly_deployments' AS table_name, record_key, column_name, cell_text
FROM (
    SELECT concat_ws('|', family_id, quarter_name, cal_year) AS record_key, COLUMNS(*)::VARCHAR
    FROM quarterly_deployments
) UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (* EXCLUDE (record_key)))
