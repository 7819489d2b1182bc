-- The change in stock value between month ends, by products that enter or leave, volume and cost.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
closings AS (
    SELECT warehouse_id, product_id, stock_date AS month_end,
        closing_stock::HUGEINT * capacity_kwh AS kwh,
        (
            SELECT usd_per_kwh FROM product_costs c
            WHERE c.product_id = counting.product_id AND valid_from <= stock_date
                AND usd_per_kwh IS NOT NULL
            ORDER BY valid_from DESC, cost_id DESC LIMIT 1
        ) AS cost
    FROM counting JOIN products USING (product_id)
    WHERE stock_date = last_day(stock_date) AND kwh IS NOT NULL
),
n AS (SELECT *, coalesce(cost, 290) AS price FROM closings),
o AS (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM n)
SELECT warehouse_id, month_end, count(*) AS product_count,
    coalesce(sum(o.kwh * o.price), 0)::DOUBLE AS opening_usd,
    coalesce(sum(n.kwh * n.price) FILTER (o.kwh IS NULL), 0)::DOUBLE AS entered_usd,
    coalesce(-sum(o.kwh * o.price) FILTER (n.kwh IS NULL), 0)::DOUBLE AS left_usd,
    coalesce(sum(n.kwh * o.price - o.kwh * o.price), 0)::DOUBLE AS volume_usd,
    coalesce(sum(n.kwh * n.price - n.kwh * o.price), 0)::DOUBLE AS cost_usd,
    coalesce(sum(n.kwh * n.price), 0)::DOUBLE AS closing_usd
FROM n FULL JOIN o USING (warehouse_id, product_id, month_end)
WHERE month_end <= (SELECT max(stock_date) FROM daily_inventory)
GROUP BY ALL
