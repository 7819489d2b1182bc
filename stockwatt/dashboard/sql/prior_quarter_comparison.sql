-- Each site's shipped energy against the previous quarter and a year earlier.
WITH sums AS (
    SELECT warehouse_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        year(stock_date) * 4 + quarter(stock_date) AS number,
        coalesce(sum(units_shipped::HUGEINT * capacity_kwh), 0) AS kwh
    FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT q.warehouse_id, q.label AS quarter_label, q.kwh / 1e6 AS shipped_gwh,
    p.kwh / 1e6 AS previous_gwh, y.kwh / 1e6 AS year_ago_gwh, (q.kwh - p.kwh) / 1e6 AS change_gwh,
    100 * (q.kwh - p.kwh) / nullif(p.kwh, 0) AS qoq_pct,
    100 * (q.kwh - y.kwh) / nullif(y.kwh, 0) AS yoy_pct
FROM sums q
LEFT JOIN sums p ON p.warehouse_id = q.warehouse_id AND p.number = q.number - 1
LEFT JOIN sums y ON y.warehouse_id = q.warehouse_id AND y.number = q.number - 4
