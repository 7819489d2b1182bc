-- Days whose stock does not follow from the day before and the day's flows.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
)
SELECT warehouse_id, product_id, d.stock_date, y.closing_stock::BIGINT AS previous_stock,
    greatest(0, previous_stock + d.units_produced - d.units_shipped) AS expected_stock,
    d.closing_stock::BIGINT AS closing_stock, d.closing_stock - expected_stock AS difference
FROM counting d JOIN counting y USING (warehouse_id, product_id)
WHERE y.stock_date = d.stock_date - 1 AND y.closing_stock IS NOT NULL
    AND d.units_produced IS NOT NULL AND d.units_shipped IS NOT NULL AND difference <> 0
