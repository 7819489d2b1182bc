-- Transfers as the overlaps of each day's queued needs and queued surpluses.
WITH counting AS (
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
levels AS (
    SELECT stock_date, product_id, warehouse_id,
        7 * greatest(shipped, 0) // n - closing_stock AS need,
        closing_stock - 9 * greatest(shipped, 0) // n AS spare
    FROM days JOIN warehouses USING (warehouse_id) WHERE closing_stock >= 0
),
needy AS (
    SELECT *,
        sum(need) OVER (PARTITION BY stock_date, product_id ORDER BY need DESC, warehouse_id)
            AS upto
    FROM levels WHERE need > 0
),
givers AS (
    SELECT *,
        sum(spare) OVER (PARTITION BY stock_date, product_id ORDER BY spare DESC, warehouse_id)
            AS upto
    FROM levels WHERE spare > 0
)
SELECT stock_date AS plan_date, product_id, g.warehouse_id AS from_warehouse_id,
    n.warehouse_id AS to_warehouse_id,
    (least(n.upto, g.upto) - greatest(n.upto - n.need, g.upto - g.spare))::BIGINT AS units
FROM needy n JOIN givers g USING (stock_date, product_id)
WHERE units > 0
