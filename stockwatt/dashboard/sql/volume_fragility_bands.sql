-- Alerts by tenth of site volume, for new and for settled sites.
WITH sites AS (
    SELECT warehouse_id, coalesce(opened_year >= 2025, false) AS is_new, count(*) AS reports,
        coalesce(sum(units_shipped), 0) AS volume, count(*) FILTER (reorder_flag) AS alerts
    FROM daily_inventory JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
),
banded AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY volume) - 1) // count(*) OVER () AS band FROM sites
)
SELECT band::INTEGER AS volume_band, is_new, count(*) AS site_count,
    sum(volume)::BIGINT AS units_shipped, sum(alerts)::BIGINT AS alert_rows,
    100 * sum(alerts) / sum(reports) AS alert_rate_pct,
    100 * sum(alerts) / (SELECT nullif(sum(alerts), 0) FROM sites) AS alert_share_pct
FROM banded
GROUP BY band, is_new
