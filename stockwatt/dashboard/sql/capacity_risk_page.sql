-- Utilization, alert rate, output and frozen cash per site and quarter.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
known AS (
    SELECT *, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        max(stock_date) OVER (PARTITION BY warehouse_id, label) AS last_date
    FROM counting JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
)
SELECT warehouse_id, label AS quarter_label,
    avg(capacity_utilization_pct) AS avg_utilization,
    max(capacity_utilization_pct)::DOUBLE AS peak_utilization,
    100 * count(*) FILTER (reorder_flag) / count(*) AS alert_rate_pct,
    coalesce(sum(units_produced::HUGEINT * capacity_kwh), 0) / 1e4
        / nullif(max(capacity_gwh) / 4, 0) AS output_pct,
    coalesce(sum(closing_stock::HUGEINT * capacity_kwh) FILTER (stock_date = last_date), 0)::DOUBLE
        * 290 AS frozen_usd
FROM known
GROUP BY warehouse_id, label
