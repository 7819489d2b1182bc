-- Each site's share and rank of shipments, in units and in energy.
WITH sites AS (
    SELECT warehouse_id, warehouse_name, coalesce(sum(units_shipped), 0)::BIGINT AS units,
        coalesce(sum(units_shipped::HUGEINT * capacity_kwh), 0) AS kwh
    FROM daily_inventory JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT warehouse_id, warehouse_name, units, kwh / 1e6 AS energy_gwh,
    100 * units / nullif(sum(units) OVER (), 0) AS units_share_pct,
    100 * kwh / nullif(sum(kwh) OVER (), 0) AS energy_share_pct,
    rank() OVER (ORDER BY units DESC) AS units_rank,
    rank() OVER (ORDER BY kwh DESC) AS energy_rank
FROM sites
