-- The number of rows in each of the nine standard reports.
WITH targets AS (
    SELECT quarter_name || ' ' || cal_year AS quarter_label, quarter_name, cal_year,
        sum(total_gwh) AS total_gwh
    FROM quarterly_deployments
    WHERE quarter_name IN ('Q1', 'Q2', 'Q3', 'Q4') AND total_gwh IS NOT NULL
    GROUP BY ALL
),
sited AS (SELECT * FROM daily_inventory JOIN warehouses USING (warehouse_id)),
named AS (SELECT * FROM sited JOIN products USING (product_id)),
targeted AS (
    SELECT DISTINCT product_id, cal_year * 4 + try_cast(quarter_name[2] AS INTEGER) AS number
    FROM daily_inventory JOIN products USING (product_id) JOIN targets USING (quarter_label)
)
SELECT 'quarterly_shipments_vs_target' AS report_name, count(DISTINCT number) AS row_count
FROM targeted
UNION ALL
SELECT 'monthly_shipment_trend', count(DISTINCT (last_day(stock_date), warehouse_name)) FROM sited
UNION ALL
SELECT unnest(['capacity_utilization_summary', 'reorder_frequency', 'production_shipment_gap']),
    (SELECT count(DISTINCT (warehouse_name, quarter_label)) FROM sited)
UNION ALL
SELECT 'weekday_weekend_pattern', count(DISTINCT (warehouse_name, isodow(stock_date) > 5))
FROM sited WHERE units_shipped > 0
UNION ALL
SELECT 'top_shipment_days', least(count(*), 10) FROM named WHERE units_shipped > 0
UNION ALL
SELECT 'quarterly_growth_by_product', count(*)
FROM targeted a JOIN targeted b ON a.product_id = b.product_id AND a.number = b.number + 1
UNION ALL
SELECT 'inventory_health_scorecard', count(DISTINCT (warehouse_name, product_name))
FROM named WHERE quarter_label = 'Q1 2026'
