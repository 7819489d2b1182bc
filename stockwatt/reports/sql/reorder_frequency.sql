-- Reports, days and reorder flags per site name and stored quarter label.
SELECT warehouse_name, quarter_label,
    count(*) AS total_days,
    count(DISTINCT stock_date) AS calendar_days,
    count(*) FILTER (reorder_flag) AS reorder_days,
    ((2000 * reorder_days + total_days) // (2 * total_days)) / 10 AS reorder_pct
FROM daily_inventory JOIN warehouses USING (warehouse_id)
GROUP BY warehouse_name, quarter_label
