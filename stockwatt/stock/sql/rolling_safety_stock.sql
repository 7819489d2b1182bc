-- Safety stock from the 28 days that end on each report.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
recent AS (
    SELECT warehouse_id, product_id, d.stock_date, d.closing_stock,
        count(r.units_shipped)::INTEGER AS days_observed,
        coalesce(sum(r.units_shipped), 0)::BIGINT AS recent_shipped
    FROM counting d JOIN counting r USING (warehouse_id, product_id)
    WHERE d.stock_date - r.stock_date BETWEEN 0 AND 27
    GROUP BY ALL
)
SELECT *, 7 * greatest(recent_shipped, 0) // nullif(days_observed, 0) AS safety_stock,
    closing_stock < safety_stock AS below_safety
FROM recent
