-- Shipped energy, alerts and products at every level of place and time.
WITH known AS (
    SELECT *, year(stock_date)::INTEGER AS year, quarter(stock_date)::INTEGER AS quarter
    FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
)
SELECT
    CASE grouping(country, warehouse_id) WHEN 0 THEN 'site' WHEN 1 THEN 'country' ELSE 'all' END
        AS place_level,
    CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END
        AS time_level,
    country, warehouse_id, year, quarter,
    coalesce(sum(units_shipped::HUGEINT * capacity_kwh), 0) / 1e6 AS shipped_gwh,
    count(*) FILTER (reorder_flag) AS alert_rows,
    count(DISTINCT product_id) AS product_count
FROM known
GROUP BY ROLLUP (country, warehouse_id), ROLLUP (year, quarter)
HAVING count(*) > 0
