-- The least-squares line through each pair's daily shipments.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
points AS (
    SELECT *, stock_date - min(stock_date) OVER (PARTITION BY warehouse_id, product_id) AS x
    FROM counting WHERE units_shipped IS NOT NULL
),
fits AS (
    SELECT warehouse_id, product_id, count(*) AS observations, min(stock_date) AS first_date,
        regr_slope(units_shipped, x) AS slope, regr_intercept(units_shipped, x) AS level,
        CASE WHEN min(units_shipped) < max(units_shipped) THEN regr_r2(units_shipped, x) END AS fit
    FROM points GROUP BY ALL HAVING count(*) >= 2
)
SELECT warehouse_id, product_id, observations, first_date,
    if(abs(slope) < 1e-9, 0, slope) AS slope_per_day,
    if(abs(level) < 1e-9, 0, level) AS start_level,
    if(abs(fit) < 1e-9, 0, fit) AS r_squared
FROM fits
