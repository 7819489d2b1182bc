-- The lines that load when each file is read by its header, numbered in load order.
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
split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS parts
    FROM inventory_uploads
),
headed AS (
    SELECT *, first(parts) OVER in_file AS header, row_number() OVER in_file AS place,
        min(line_id) OVER (PARTITION BY file_name) AS file_rank,
        ['date', 'quarter', 'warehouse_id', 'product_id', 'units_received', 'units_produced',
            'units_shipped', 'closing_stock', 'reorder_flag', 'capacity_utilization_pct'] AS names
    FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no, line_id)
),
lines AS (
    SELECT *, [parts[list_position(header, name)] FOR name IN names] AS f FROM headed
    WHERE place > 1 AND len(parts) = 10 AND list_sort(header) = list_sort(names)
),
typed AS (
    SELECT file_rank, place, file_name, try_cast(f[1] AS DATE) AS stock_date, f[2] AS quarter_label,
        f[3] AS warehouse_id, f[4] AS product_id, try_cast(f[5] AS INTEGER) AS units_received,
        try_cast(f[6] AS INTEGER) AS units_produced, try_cast(f[7] AS INTEGER) AS units_shipped,
        try_cast(f[8] AS INTEGER) AS closing_stock, lower(f[9]) = 'true' AS reorder_flag,
        try_cast(regexp_extract(f[10], '-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(18, 3)) AS fill
    FROM lines
    WHERE regexp_full_match(array_to_string(f, ','),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}(,[^,]{1,10}){3}(,-?[0-9]+){4},[a-zA-Z]+,-?[0-9]+(\.[0-9]+)?')
        AND lower(f[9]) IN ('true', 'false')
),
sound AS (
    SELECT * FROM typed
    WHERE COLUMNS(*) IS NOT NULL AND stock_date >= DATE '0001-01-01' AND abs(fill) < 9999.995
),
loaded AS (
    SELECT row_number() OVER (ORDER BY file_rank, place) AS id,
        sound.* EXCLUDE (file_rank, place, fill),
        fill::DECIMAL(6, 2) AS capacity_utilization_pct,
        warehouse_name, capacity_kwh, total_gwh::DECIMAL(20, 2) AS total_gwh
    FROM sound
    JOIN (warehouses SEMI JOIN good_sites USING (warehouse_id)) USING (warehouse_id)
    JOIN (products SEMI JOIN good_products USING (product_id)) USING (product_id)
    JOIN targets USING (quarter_label)
)
SELECT *, id = max(id) OVER (PARTITION BY stock_date, warehouse_id, product_id) AS is_current
FROM loaded
