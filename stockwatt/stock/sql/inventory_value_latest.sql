-- Each site's stock on the last reported day, at the blended cost.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
)
SELECT warehouse_id, warehouse_name, stock_date AS as_of,
    coalesce(sum(closing_stock), 0)::BIGINT AS stock_units,
    coalesce(sum(closing_stock::HUGEINT * capacity_kwh), 0)::DOUBLE AS stock_kwh,
    stock_kwh * 290 AS value_usd
FROM counting JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
WHERE stock_date = (SELECT max(stock_date) FROM daily_inventory)
GROUP BY warehouse_id, warehouse_name, stock_date
