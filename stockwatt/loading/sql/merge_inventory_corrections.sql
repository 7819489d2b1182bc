-- The daily fact after each day's deciding correction.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
deciding AS (
    SELECT * FROM inventory_corrections
    QUALIFY row_number() OVER (
        PARTITION BY stock_date, warehouse_id, product_id
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
SELECT stock_date, warehouse_id, product_id, units_received, units_produced, units_shipped,
    closing_stock, reorder_flag, capacity_utilization_pct, 'report' AS origin
FROM counting ANTI JOIN deciding USING (stock_date, warehouse_id, product_id)
UNION ALL
SELECT stock_date, warehouse_id, product_id, c.units_received, c.units_produced, c.units_shipped,
    c.closing_stock, c.reorder_flag, c.capacity_utilization_pct,
    if(report_id IS NULL, 'inserted', 'updated')
FROM deciding c LEFT JOIN counting USING (stock_date, warehouse_id, product_id)
WHERE NOT is_delete
