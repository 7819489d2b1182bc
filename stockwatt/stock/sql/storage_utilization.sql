-- Each report's stock against the room for 4% of its site's yearly capacity.
WITH measured AS (
    SELECT *,
        greatest(1, (capacity_gwh * 100)::HUGEINT * 40000 // (capacity_kwh * 100)::HUGEINT) AS room,
        least(greatest(closing_stock, 0), room) * 10000 AS scaled,
        scaled // room AS points, scaled % room AS excess
    FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
    WHERE closing_stock IS NOT NULL AND capacity_gwh IS NOT NULL AND capacity_kwh > 0
)
SELECT report_id, warehouse_id, product_id, stock_date, room::BIGINT AS max_storage,
    ((points + if(2 * excess = room, points % 2, (2 * excess > room)::INTEGER))::INTEGER * 0.01)
        ::DECIMAL(6, 2) AS utilization_pct,
    greatest(0, closing_stock - room)::BIGINT AS overflow_units
FROM measured
