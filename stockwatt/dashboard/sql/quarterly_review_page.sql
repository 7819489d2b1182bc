-- Each family's shipped energy against its target and its previous quarter.
WITH deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
actuals AS (
    SELECT family_id, date_trunc('quarter', stock_date)::DATE AS start,
        sum(units_shipped::HUGEINT * capacity_kwh) AS kwh
    FROM daily_inventory JOIN products USING (product_id) GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(a.kwh, 0) AS actual, coalesce(p.kwh, 0) AS previous
    FROM deployments d
    LEFT JOIN actuals a ON a.family_id = d.family_id AND a.start = quarter_start
    LEFT JOIN actuals p ON p.family_id = d.family_id AND p.start = quarter_start - INTERVAL 3 MONTH
)
SELECT family_id, label AS quarter_label,
    (cal_year * 4 + quarter(quarter_start))::INTEGER AS sort_key,
    total_gwh::DOUBLE AS target_gwh, actual / 1e6 AS actual_gwh, previous / 1e6 AS previous_gwh,
    actual / 1e4 / nullif(total_gwh, 0) AS pct_achieved,
    100 * (actual - previous) / nullif(previous, 0) AS growth_pct,
    actual >= total_gwh * 1000000 AS hit_target
FROM compared
