-- Each quarter's total, split 90/10 and converted to whole units.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
)
SELECT quarter_label, quarter_name AS quarter, cal_year AS year,
    total_gwh::DECIMAL(20, 2) AS total_gwh,
    round(total_gwh * 0.9, 2)::DECIMAL(20, 2) AS utility_gwh,
    round(total_gwh * 0.1, 2)::DECIMAL(20, 2) AS residential_gwh,
    ((total_gwh * 9000)::HUGEINT // 39)::BIGINT AS utility_units,
    ((total_gwh * 1000000)::HUGEINT // 135)::BIGINT AS residential_units
FROM targets
