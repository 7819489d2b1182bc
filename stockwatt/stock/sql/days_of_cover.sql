-- How long each quarter's last stock would last, and how often stock turned.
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
)
SELECT warehouse_id, product_id,
    'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
    (first(closing_stock ORDER BY stock_date DESC) FILTER (closing_stock IS NOT NULL))::BIGINT
        AS end_stock,
    avg(closing_stock) AS avg_stock, shipped / n AS daily_demand,
    CASE WHEN shipped > 0 THEN end_stock / daily_demand END AS days_of_cover,
    CASE WHEN avg_stock > 0 THEN shipped / avg_stock END AS turns
FROM days
GROUP BY warehouse_id, product_id, quarter_start, shipped, n
