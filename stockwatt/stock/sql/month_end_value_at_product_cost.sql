-- Each site's month-end stock at the product costs then in force.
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
)
SELECT warehouse_id, month_end, sum(kwh)::DOUBLE AS stock_kwh,
    sum(kwh * coalesce(cost, 290))::DOUBLE AS value_usd, stock_kwh * 290 AS blended_value_usd,
    count(*) FILTER (cost IS NULL) AS uncosted_products
FROM closings
GROUP BY warehouse_id, month_end
