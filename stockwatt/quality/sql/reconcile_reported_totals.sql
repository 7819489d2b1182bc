-- Each family's daily shipments against its published quarterly total.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
published AS (SELECT * FROM deployments WHERE total_gwh IS NOT NULL),
reported AS (
    SELECT family_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        sum(units_shipped::HUGEINT * capacity_kwh) AS kwh
    FROM counting JOIN products USING (product_id)
    WHERE units_shipped IS NOT NULL AND family_id IS NOT NULL AND capacity_kwh IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, kwh - total_gwh * 1000000 AS gap
    FROM published FULL JOIN reported USING (family_id, label)
)
SELECT family_id, label AS quarter_label, total_gwh::DOUBLE AS published_gwh,
    kwh / 1e6 AS daily_gwh, gap / 1e6 AS difference_gwh,
    CASE WHEN total_gwh IS NULL THEN 'no_total' WHEN kwh IS NULL THEN 'no_reports'
        WHEN abs(gap) <= 10000 THEN 'match' WHEN gap > 0 THEN 'over' ELSE 'under' END AS status
FROM compared
