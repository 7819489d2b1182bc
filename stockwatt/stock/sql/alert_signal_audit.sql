-- Each pair's reorder flags against the seven-day rule.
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
judged AS (
    SELECT *, coalesce(closing_stock < 7 * greatest(shipped, 0) // n, false) AS low,
        coalesce(reorder_flag, false) AS flagged
    FROM days
)
SELECT warehouse_id, product_id, count(*) AS report_days,
    count(*) FILTER (flagged) AS flagged_days, count(*) FILTER (low) AS low_days,
    count(*) FILTER (low AND NOT flagged) AS missed_days,
    count(*) FILTER (flagged AND NOT low) AS needless_days,
    CASE WHEN flagged_days = 0 AND low_days > 0 THEN 'dead'
        WHEN 3 * flagged_days >= report_days THEN 'noisy' ELSE 'ok' END AS verdict
FROM judged
GROUP BY warehouse_id, product_id
