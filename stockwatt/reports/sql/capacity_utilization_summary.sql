-- Mean, peak and lowest utilization per site name and stored quarter label.
WITH sums AS (
    SELECT warehouse_name, quarter_label,
        (sum(capacity_utilization_pct) * 100)::HUGEINT AS points,
        nullif(count(capacity_utilization_pct), 0) AS n,
        max(capacity_utilization_pct)::DOUBLE AS peak_utilization,
        min(capacity_utilization_pct)::DOUBLE AS min_utilization
    FROM daily_inventory JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
SELECT warehouse_name, quarter_label,
    sign(points) * ((2 * abs(points) + n) // (2 * n)) / 100 AS avg_utilization,
    peak_utilization, min_utilization
FROM sums
