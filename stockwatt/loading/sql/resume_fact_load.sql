-- The complete reports of known sites and products.
WITH complete AS (SELECT * FROM daily_inventory WHERE COLUMNS(*) IS NOT NULL)
SELECT report_id AS id, strftime(stock_date, '%Y-%m-%d') AS date_key, quarter_label,
    warehouse_id, product_id, units_received, units_produced, units_shipped,
    closing_stock, reorder_flag, capacity_utilization_pct
FROM complete JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
