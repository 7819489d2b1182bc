-- The monthly summary per site, built from all reports at once.
WITH marked AS (
    SELECT *,
        report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
            AS counts
    FROM daily_inventory
)
SELECT warehouse_id, strftime(stock_date, '%Y-%m') AS year_month,
    count(*) FILTER (counts) AS report_count,
    coalesce(sum(units_produced) FILTER (counts), 0)::BIGINT AS units_produced,
    coalesce(sum(units_shipped) FILTER (counts), 0)::BIGINT AS units_shipped,
    count(*) FILTER (counts AND reorder_flag) AS alert_rows,
    NOT bool_and(epoch_us(reported_at) < epoch_us(TIMESTAMP '2026-01-01')) AS refreshed
FROM marked GROUP BY ALL
