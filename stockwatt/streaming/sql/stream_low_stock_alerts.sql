-- The days on which a pair's reorder flag turns.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
turns AS (
    SELECT * FROM counting WHERE reorder_flag IS NOT NULL
    QUALIFY reorder_flag <> lag(reorder_flag, 1, false)
        OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date)
)
SELECT warehouse_id, product_id, stock_date, if(reorder_flag, 'raised', 'cleared') AS event,
    closing_stock,
    CASE WHEN NOT reorder_flag THEN stock_date - lag(stock_date) OVER pair END::INTEGER AS days_open
FROM turns
WINDOW pair AS (PARTITION BY warehouse_id, product_id ORDER BY stock_date)
