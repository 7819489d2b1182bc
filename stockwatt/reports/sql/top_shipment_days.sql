-- The ten reports with the most units shipped.
SELECT report_id, strftime(stock_date, '%Y-%m-%d') AS date_key, warehouse_name, product_name,
    units_shipped, closing_stock, capacity_utilization_pct
FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
WHERE units_shipped > 0
ORDER BY units_shipped DESC, report_id
LIMIT 10
