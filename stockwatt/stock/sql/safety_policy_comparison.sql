-- Alerts per site when stock is rolled report by report under each of the two rules.
WITH RECURSIVE counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
dated AS (SELECT *, date_trunc('quarter', stock_date)::DATE AS quarter_start FROM counting),
days AS (
    SELECT *,
        ((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start) AS n,
        coalesce(sum(units_shipped) OVER pair_quarter, 0) AS shipped
    FROM dated
    WINDOW pair_quarter AS (PARTITION BY warehouse_id, product_id, quarter_start)
),
steps AS MATERIALIZED (
    SELECT warehouse_id, product_id, quarter_start, stock_date, n, greatest(shipped, 0) AS volume,
        coalesce(units_produced, 0)::HUGEINT - coalesce(units_shipped, 0) AS change,
        row_number() OVER (PARTITION BY warehouse_id, product_id, quarter_start ORDER BY stock_date)
            AS step
    FROM days
),
levels AS (
    SELECT warehouse_id, product_id, quarter_start,
        unnest(['volume_share', 'days_of_cover']) AS policy,
        unnest([12 * volume // 100, 9 * volume // n]) AS opening,
        unnest([7 * volume // 100, 7 * volume // n]) AS safety
    FROM steps WHERE step = 1
),
rolled(warehouse_id, product_id, quarter_start, policy, safety, step, stock) AS (
    SELECT warehouse_id, product_id, quarter_start, policy, safety, 0::BIGINT, opening FROM levels
    UNION ALL
    SELECT warehouse_id, product_id, quarter_start, policy, safety, s.step,
        greatest(0, stock + change)
    FROM rolled r JOIN steps s USING (warehouse_id, product_id, quarter_start)
    WHERE s.step = r.step + 1
)
SELECT policy, warehouse_id, count(*) AS total_days, count(*) FILTER (stock < safety) AS alert_days,
    100 * alert_days / total_days AS rate_pct
FROM rolled WHERE step > 0
GROUP BY policy, warehouse_id
