-- Each site's mean shipments by kind of day, relative to its workdays.
WITH typed AS (
    SELECT warehouse_id, units_shipped,
        CASE
            WHEN EXISTS (FROM holidays h WHERE h.country = w.country AND holiday_date = stock_date)
                THEN 'holiday'
            WHEN isodow(stock_date) > 5 THEN 'weekend'
            ELSE 'workday'
        END AS day_type
    FROM daily_inventory JOIN warehouses w USING (warehouse_id)
    WHERE units_shipped IS NOT NULL
),
means AS (
    SELECT warehouse_id, day_type, count(*) AS report_count, avg(units_shipped) AS avg_shipped
    FROM typed GROUP BY ALL
)
SELECT m.*, m.avg_shipped / nullif(w.avg_shipped, 0) AS effect_ratio
FROM means m LEFT JOIN means w ON w.warehouse_id = m.warehouse_id AND w.day_type = 'workday'
