-- Null and blank values in every column of the star schema's inputs.
WITH counts AS (
    SELECT 'warehouses' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM warehouses
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM products
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'quarterly_deployments' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM quarterly_deployments
    ) UNPIVOT (figures FOR column_name IN (*))
    UNION ALL
    SELECT 'daily_inventory' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM daily_inventory
    ) UNPIVOT (figures FOR column_name IN (*))
)
SELECT table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_rows,
    figures[2] - figures[3] AS blank_rows, 100 * null_rows / nullif(row_count, 0) AS null_pct
FROM counts
