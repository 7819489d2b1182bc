-- Runs of consecutive flagged days per pair, with how each ended.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
flagged AS (
    SELECT *, stock_date
        - (row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date))::INTEGER
        AS island
    FROM counting WHERE reorder_flag
),
episodes AS (
    SELECT warehouse_id, product_id, min(stock_date) AS start_date, max(stock_date) AS end_date,
        count(*)::INTEGER AS length_days, min(closing_stock) AS lowest_stock,
        coalesce(sum(units_shipped), 0)::BIGINT AS units_shipped
    FROM flagged GROUP BY warehouse_id, product_id, island
),
spans AS (SELECT warehouse_id, product_id, max(stock_date) AS last_date FROM counting GROUP BY ALL)
SELECT e.*,
    CASE WHEN NOT n.reorder_flag THEN 'recovered' WHEN end_date = last_date THEN 'open'
        ELSE 'unknown' END AS outcome
FROM episodes e
JOIN spans USING (warehouse_id, product_id)
LEFT JOIN counting n ON n.warehouse_id = e.warehouse_id AND n.product_id = e.product_id
    AND n.stock_date = end_date + 1
