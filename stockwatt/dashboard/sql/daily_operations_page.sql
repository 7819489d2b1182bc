-- Each site's stock against a week of cover, and its production against shipments.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
dated AS (SELECT *, max(stock_date) OVER () AS today FROM counting),
pairs AS (
    SELECT warehouse_id, warehouse_name, product_id,
        today - date_trunc('quarter', today)::DATE + 1 AS days,
        first(closing_stock ORDER BY stock_date DESC) FILTER (closing_stock IS NOT NULL)
            * max(capacity_kwh)::DECIMAL(20, 2) AS stock,
        sum(units_produced) * max(capacity_kwh) AS produced,
        sum(units_shipped) * max(capacity_kwh) AS shipped,
        count(*) FILTER (reorder_flag AND stock_date = today) AS flagged
    FROM dated JOIN warehouses USING (warehouse_id) JOIN products USING (product_id)
    WHERE date_trunc('quarter', stock_date) = date_trunc('quarter', today)
    GROUP BY ALL
),
sites AS (
    SELECT warehouse_id, warehouse_name, days, sum(flagged) AS flagged,
        coalesce(sum(stock), 0) AS stock, coalesce(sum(produced), 0) AS produced,
        coalesce(sum(shipped), 0) AS shipped
    FROM pairs GROUP BY ALL
)
SELECT warehouse_id, warehouse_name, stock / 1e6 AS stock_gwh,
    7 * shipped / 1e6 / days AS safety_gwh, produced / 1e6 AS produced_gwh,
    shipped / 1e6 AS shipped_gwh, flagged::BIGINT AS products_flagged,
    stock * days < 7 * shipped AS running_low, produced >= shipped AS keeping_pace
FROM sites
