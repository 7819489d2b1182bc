-- The first ten totals of units shipped by quarter label and site name.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
),
sums AS (
    SELECT quarter_label, warehouse_name, sum(units_shipped)::BIGINT AS units_shipped
    FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN targets USING (quarter_label)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY quarter_label, warehouse_name NULLS LAST))::INTEGER AS position,
    *, format('{:,}', units_shipped) AS units_text
FROM sums
QUALIFY position <= 10
