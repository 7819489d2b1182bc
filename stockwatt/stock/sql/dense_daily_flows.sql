-- Every day from a pair's first to its last report, with stock carried forward.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
calendar AS (
    SELECT warehouse_id, product_id,
        unnest(generate_series(min(stock_date), max(stock_date), INTERVAL 1 DAY))::DATE
            AS stock_date
    FROM counting GROUP BY warehouse_id, product_id
)
SELECT warehouse_id, product_id, stock_date, report_id IS NOT NULL AS was_reported,
    coalesce(units_received, 0) AS units_received, coalesce(units_produced, 0) AS units_produced,
    coalesce(units_shipped, 0) AS units_shipped,
    last_value(closing_stock IGNORE NULLS)
        OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date) AS closing_stock
FROM calendar LEFT JOIN counting USING (warehouse_id, product_id, stock_date)
