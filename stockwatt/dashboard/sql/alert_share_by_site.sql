-- Each site's share of all reorder alerts.
WITH sites AS (
    SELECT warehouse_id, warehouse_name, coalesce(sum(units_shipped), 0)::BIGINT AS units_shipped,
        count(*) FILTER (reorder_flag) AS alert_rows
    FROM daily_inventory JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
SELECT *, 100 * alert_rows / nullif(sum(alert_rows) OVER (), 0) AS alert_share_pct FROM sites
