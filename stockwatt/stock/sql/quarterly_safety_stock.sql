-- Safety and opening stock per pair and quarter, and the days below safety.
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
levels AS (SELECT *, greatest(7 * shipped // n, 0) AS safety FROM days)
SELECT warehouse_id, product_id,
    'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
    n::INTEGER AS quarter_days, shipped::BIGINT AS shipped, safety::BIGINT AS safety_stock,
    greatest(9 * shipped // n, 0)::BIGINT AS opening_stock,
    count(*) FILTER (closing_stock < safety) AS alert_days,
    min(stock_date) FILTER (closing_stock < safety) AS first_alert
FROM levels
GROUP BY warehouse_id, product_id, quarter_start, n, shipped, safety
