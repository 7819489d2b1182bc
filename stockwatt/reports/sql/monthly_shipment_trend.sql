-- Total and mean shipments per month and site name.
WITH sums AS (
    SELECT year(stock_date)::INTEGER AS year, month(stock_date)::INTEGER AS month,
        monthname(stock_date) AS month_name, warehouse_name,
        sum(units_shipped) AS units, nullif(count(units_shipped), 0) AS n
    FROM daily_inventory JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
SELECT year, month, month_name, warehouse_name, units::BIGINT AS total_shipped,
    sign(units) * ((20 * abs(units) + n) // (2 * n)) / 10 AS avg_daily_shipped
FROM sums
