-- Each site's greatest tolerable threshold, found by trying every one.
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
trials AS (
    SELECT warehouse_id, closing_stock, shipped::BIGINT AS shipped, n, unnest(range(301)) AS tenths
    FROM days WHERE closing_stock >= 0 AND shipped > 0
),
rates AS (
    SELECT warehouse_id, tenths, count(*) AS judged_rows,
        count(*) FILTER (closing_stock < tenths * shipped // (10 * n)) AS alerts
    FROM trials GROUP BY ALL
)
SELECT warehouse_id, judged_rows, max(tenths) / 10 AS cover_days,
    arg_max(alerts, tenths) AS alert_rows
FROM rates WHERE alerts * 1000 <= judged_rows * 13
GROUP BY ALL
