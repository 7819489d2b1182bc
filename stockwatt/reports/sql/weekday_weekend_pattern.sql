-- Mean flows on the shipping days of each site name, weekdays against weekends.
WITH sums AS (
    SELECT warehouse_name, if(isodow(stock_date) > 5, 'Weekend', 'Weekday') AS day_type,
        sum(units_shipped) AS shipped, count(*) AS n,
        sum(units_produced) AS produced, nullif(count(units_produced), 0) AS m
    FROM daily_inventory JOIN warehouses USING (warehouse_id)
    WHERE units_shipped > 0
    GROUP BY ALL
)
SELECT warehouse_name, day_type,
    ((20 * shipped + n) // (2 * n)) / 10 AS avg_shipped,
    sign(produced) * ((20 * abs(produced) + m) // (2 * m)) / 10 AS avg_produced
FROM sums
