-- Mean stock, utilization and shipments, and alerts, per site and product name.
WITH sums AS (
    SELECT warehouse_name, product_name,
        sum(closing_stock) AS stock, nullif(count(closing_stock), 0) AS s,
        (sum(capacity_utilization_pct) * 100)::HUGEINT AS points,
        nullif(count(capacity_utilization_pct), 0) * 100 AS p,
        sum(units_shipped) AS units, nullif(count(units_shipped), 0) AS u,
        count(*) FILTER (reorder_flag) AS days_below_safety
    FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
    WHERE quarter_label = 'Q1 2026'
    GROUP BY ALL
)
SELECT warehouse_name, product_name,
    (sign(stock) * ((2 * abs(stock) + s) // (2 * s)))::BIGINT AS avg_stock,
    sign(points) * ((20 * abs(points) + p) // (2 * p)) / 10 AS avg_util_pct,
    days_below_safety,
    sign(units) * ((20 * abs(units) + u) // (2 * u)) / 10 AS avg_daily_shipments
FROM sums
