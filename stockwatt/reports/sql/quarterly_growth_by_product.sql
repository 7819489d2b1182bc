-- Growth in units shipped between adjacent quarters, per product.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
),
sums AS (
    SELECT product_id, product_name, quarter_label,
        cal_year * 4 + try_cast(quarter_name[2] AS INTEGER) AS number, sum(units_shipped) AS units
    FROM daily_inventory JOIN products USING (product_id) JOIN targets USING (quarter_label)
    GROUP BY ALL
),
steps AS (
    SELECT later.*, earlier.units AS base, later.units - earlier.units AS change
    FROM sums later
    JOIN sums earlier ON later.product_id = earlier.product_id AND later.number = earlier.number + 1
)
SELECT product_id, quarter_label AS current_quarter, product_name,
    units::BIGINT AS current_shipped, base::BIGINT AS prev_shipped,
    sign(change) * sign(base)
        * ((2000 * abs(change) + abs(base)) // nullif(2 * abs(base), 0)) / 10 AS qoq_growth_pct
FROM steps
