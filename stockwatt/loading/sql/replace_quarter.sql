-- Rows, units and alerts per quarter after Q4 2025 is restated.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
dated AS (SELECT *, date_trunc('quarter', stock_date)::DATE AS quarter_start FROM counting),
days AS (
    SELECT *,
        ((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start) AS n,
        coalesce(sum(units_shipped) OVER pair_quarter, 0) AS shipped
    FROM dated
    WINDOW pair_quarter AS (PARTITION BY warehouse_id, product_id, quarter_start)
),
stored AS (
    SELECT stock_date, units_shipped, reorder_flag, false AS restated
    FROM daily_inventory WHERE date_trunc('quarter', stock_date) <> DATE '2025-10-01'
    UNION ALL
    SELECT stock_date, units_shipped, closing_stock < 7 * greatest(shipped, 0) // n, true
    FROM days WHERE quarter_start = DATE '2025-10-01'
)
SELECT 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS quarter_label,
    count(*) AS row_count, coalesce(sum(units_shipped), 0)::BIGINT AS units_shipped,
    count(*) FILTER (reorder_flag) AS alert_rows, restated
FROM stored GROUP BY ALL
