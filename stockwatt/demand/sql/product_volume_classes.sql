-- Each quarter's products classed A, B or C by their place in shipped energy.
WITH volumes AS (
    SELECT 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label, product_id,
        sum(units_shipped::HUGEINT * capacity_kwh) AS kwh
    FROM daily_inventory JOIN products USING (product_id)
    GROUP BY ALL HAVING kwh > 0
),
queued AS (
    SELECT *, sum(kwh) OVER (PARTITION BY label ORDER BY kwh DESC, product_id) AS covered,
        sum(kwh) OVER (PARTITION BY label) AS whole
    FROM volumes
)
SELECT label AS quarter_label, product_id, kwh / 1e6 AS shipped_gwh,
    100 * covered / whole AS cumulative_pct,
    CASE WHEN covered - kwh < 0.80 * whole THEN 'A' WHEN covered - kwh < 0.95 * whole THEN 'B'
        ELSE 'C' END AS volume_class
FROM queued
