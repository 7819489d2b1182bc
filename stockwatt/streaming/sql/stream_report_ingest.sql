-- The complete reports of known sites and products, in energy and dollars.
WITH complete AS (SELECT * FROM daily_inventory WHERE COLUMNS(*) IS NOT NULL)
SELECT report_id, stock_date,
    'Q' || quarter(stock_date) || ' ' || year(stock_date) AS calendar_quarter,
    warehouse_id, product_id, reorder_flag,
    units_shipped::HUGEINT * capacity_kwh / 1e6 AS shipped_gwh,
    (closing_stock::HUGEINT * capacity_kwh * 290)::DOUBLE AS stock_value_usd
FROM complete JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
