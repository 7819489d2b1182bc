-- Energy shipped per stored quarter label, against the published total.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
),
hundredths_of_kwh AS (
    SELECT quarter_label, total_gwh,
        (total_gwh * 100)::HUGEINT * 1000000 AS target,
        sum(units_shipped * (capacity_kwh * 100)::HUGEINT) AS actual
    FROM daily_inventory JOIN products USING (product_id) JOIN targets USING (quarter_label)
    GROUP BY ALL
)
SELECT quarter_label, total_gwh::DOUBLE AS target_gwh,
    sign(actual) * ((abs(actual) + 500000) // 1000000) / 100 AS actual_gwh,
    sign(actual) * sign(target)
        * ((2000 * abs(actual) + abs(target)) // nullif(2 * abs(target), 0)) / 10 AS pct_achieved
FROM hundredths_of_kwh
