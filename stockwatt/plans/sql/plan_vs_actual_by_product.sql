-- Planned against reported flows per product and quarter.
WITH deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
plans AS (
    SELECT *,
        (total_gwh * 100)::HUGEINT * (plan_share * 10000)::HUGEINT * 100
            // (capacity_kwh * 100)::HUGEINT AS units
    FROM deployments JOIN products USING (family_id)
    WHERE total_gwh >= 0 AND plan_share >= 0 AND capacity_kwh > 0
),
actuals AS (
    SELECT product_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        sum(units_shipped) AS shipped, sum(units_produced) AS produced,
        sum(units_received) AS received
    FROM daily_inventory GROUP BY ALL
)
SELECT product_id, label AS quarter_label, units::BIGINT AS planned_shipped,
    (units * 105 // 100)::BIGINT AS planned_produced,
    (units * 110 // 100)::BIGINT AS planned_received,
    coalesce(shipped, 0)::BIGINT AS actual_shipped,
    coalesce(produced, 0)::BIGINT AS actual_produced,
    coalesce(received, 0)::BIGINT AS actual_received,
    actual_shipped - planned_shipped AS shipped_variance
FROM plans FULL JOIN actuals USING (product_id, label)
