-- Each pair's newest report that states its stock.
SELECT warehouse_id, product_id, report_id, stock_date, closing_stock, reorder_flag,
    capacity_utilization_pct
FROM daily_inventory
WHERE closing_stock IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id, product_id ORDER BY stock_date DESC, report_id DESC
) = 1
