-- Production minus shipments per site name and stored quarter label.
WITH sums AS (
    SELECT warehouse_name, quarter_label,
        sum(units_produced) AS produced, sum(units_shipped) AS shipped, produced - shipped AS gap
    FROM daily_inventory JOIN warehouses USING (warehouse_id)
    GROUP BY warehouse_name, quarter_label
)
SELECT warehouse_name, quarter_label, produced::BIGINT AS total_produced,
    shipped::BIGINT AS total_shipped, gap::BIGINT AS surplus,
    sign(gap) * sign(shipped)
        * ((2000 * abs(gap) + abs(shipped)) // nullif(2 * abs(shipped), 0)) / 10 AS surplus_pct
FROM sums
