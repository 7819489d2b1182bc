-- Every site with what it has reported.
SELECT warehouse_id, warehouse_name, status, opened_year,
    count(report_id) AS report_count,
    coalesce(sum(d.units_shipped), 0)::BIGINT AS units_shipped,
    count(*) FILTER (reorder_flag) AS alert_rows,
    count(*) FILTER (d.units_shipped > 0 AND year(stock_date) < opened_year) AS rows_before_opening,
    min(stock_date) FILTER (d.units_shipped > 0) AS first_shipment,
    CASE WHEN report_count = 0 THEN 'no_rows' WHEN first_shipment IS NULL THEN 'idle'
        ELSE 'shipping' END AS activity
FROM warehouses LEFT JOIN daily_inventory d USING (warehouse_id)
GROUP BY warehouse_id, warehouse_name, status, opened_year
