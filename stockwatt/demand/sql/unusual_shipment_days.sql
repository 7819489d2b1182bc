-- Days far above the median of the pair's shipping days on the same weekday.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
centred AS (
    SELECT *, median(units_shipped::DOUBLE) OVER peers AS usual_units, count(*) OVER peers AS n
    FROM counting WHERE units_shipped > 0
    WINDOW peers AS (PARTITION BY warehouse_id, product_id, isodow(stock_date))
),
scaled AS (
    SELECT *, median(abs(units_shipped - usual_units)) OVER peers AS usual_deviation
    FROM centred
    WINDOW peers AS (PARTITION BY warehouse_id, product_id, isodow(stock_date))
)
SELECT warehouse_id, product_id, stock_date, units_shipped, usual_units, usual_deviation,
    (units_shipped - usual_units) / greatest(usual_deviation, 1) AS score
FROM scaled WHERE n >= 8 AND score > 6
