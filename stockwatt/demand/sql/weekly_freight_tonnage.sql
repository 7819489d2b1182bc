-- Tons shipped per site and ISO week, with the heaviest day.
WITH days AS (
    SELECT warehouse_id, stock_date, sum(units_shipped::HUGEINT * unit_weight_tons) AS weight
    FROM daily_inventory JOIN products USING (product_id)
    WHERE units_shipped > 0 AND unit_weight_tons IS NOT NULL
    GROUP BY ALL
)
SELECT warehouse_id, date_trunc('week', stock_date)::DATE AS week_start,
    isoyear(stock_date)::INTEGER AS iso_year, week(stock_date)::INTEGER AS iso_week,
    sum(weight)::DOUBLE AS tons, first(stock_date ORDER BY weight DESC, stock_date) AS peak_day,
    max(weight)::DOUBLE AS peak_day_tons
FROM days GROUP BY ALL
