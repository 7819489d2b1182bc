-- Stretches of 30 days or more in which a pair held stock and shipped nothing.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
marked AS (
    SELECT *,
        max(stock_date) FILTER (units_shipped > 0 OR closing_stock <= 0)
            OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date) AS last_busy
    FROM counting
),
idle AS (
    SELECT *,
        row_number() OVER days = 1
            OR (stock_date - lag(stock_date) OVER days > 1
                AND closing_stock < lag(closing_stock) OVER days) AS opens
    FROM marked WHERE units_shipped <= 0 AND closing_stock > 0
    WINDOW days AS (PARTITION BY warehouse_id, product_id, last_busy ORDER BY stock_date)
),
started AS (
    SELECT *,
        max(stock_date) FILTER (opens)
            OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date) AS start_date
    FROM idle
),
stretches AS (
    SELECT warehouse_id, product_id, start_date, max(stock_date) AS end_date,
        count(*)::INTEGER AS idle_days, min(closing_stock) AS idle_units
    FROM started GROUP BY ALL
)
SELECT stretches.*, idle_units * capacity_kwh::DOUBLE * 290 AS value_usd
FROM stretches LEFT JOIN products USING (product_id)
WHERE idle_days >= 30
