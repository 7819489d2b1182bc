-- Each family's shipped energy against its quarterly target.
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
shipped AS (
    SELECT family_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        max(stock_date) AS through_date,
        coalesce(sum(units_shipped::HUGEINT * capacity_kwh), 0) / 1e6 AS shipped_gwh
    FROM counting JOIN products USING (product_id)
    WHERE family_id IS NOT NULL
    GROUP BY ALL
)
SELECT family_id, label AS quarter_label, through_date, shipped_gwh,
    total_gwh::DOUBLE AS target_gwh, 100 * shipped_gwh / nullif(target_gwh, 0) AS pct_achieved
FROM shipped LEFT JOIN deployments USING (family_id, label)
