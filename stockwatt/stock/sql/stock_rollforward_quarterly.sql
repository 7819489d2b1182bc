-- Stock rolled one report after the other, anew in each quarter.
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
rolled(warehouse_id, product_id, quarter_start, step, opening, stock, unmet, unmet_so_far) AS (
    SELECT DISTINCT warehouse_id, product_id, quarter_start, 0::BIGINT, 0::HUGEINT, 9 * volume // n,
        0::HUGEINT, 0::HUGEINT
    FROM steps
    UNION ALL
    SELECT warehouse_id, product_id, quarter_start, s.step, stock, greatest(0, stock + change),
        greatest(0, -stock - change), unmet_so_far + greatest(0, -stock - change)
    FROM rolled r JOIN steps s USING (warehouse_id, product_id, quarter_start)
    WHERE s.step = r.step + 1
)
SELECT warehouse_id, product_id, stock_date, opening::BIGINT AS opening_stock,
    stock::BIGINT AS rolled_stock, unmet::BIGINT AS unmet_units,
    unmet_so_far::BIGINT AS cumulative_unmet
FROM rolled JOIN steps USING (warehouse_id, product_id, quarter_start, step)
