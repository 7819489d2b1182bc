-- Every line matched anew at every month's end since it was ordered.
WITH shipments AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(moved_at))::DATE AS day FROM stock_movements
    WHERE units IS NOT NULL AND lower(trim(movement_type, ' ')) = 'shipped'
),
orders AS (
    SELECT DISTINCT *, date_trunc('month', make_timestamp(epoch_us(ordered_at))) AS ordered_in
    FROM customer_orders
),
line_months AS (
    SELECT *,
        last_day(unnest(generate_series(
            ordered_in, (SELECT max(ordered_in) FROM orders), INTERVAL 1 MONTH))) AS month_end
    FROM orders JOIN products USING (product_id)
    WHERE promised_date IS NOT NULL AND ordered_units > 0 AND capacity_kwh IS NOT NULL
),
matched AS (
    SELECT *, sum(ordered_units) OVER turn AS asked,
        (
            SELECT greatest(sum(units), 0) FROM shipments s
            WHERE s.order_id = l.order_id AND s.product_id = l.product_id AND day <= month_end
        ) AS shipped
    FROM line_months l
    WINDOW turn AS (
        PARTITION BY order_id, product_id, month_end ORDER BY promised_date, order_line_id)
),
rests AS (
    SELECT *, least(greatest(asked - shipped, 0), ordered_units) * capacity_kwh AS open_kwh
    FROM matched
),
months AS (
    SELECT warehouse_id, month_end, sum(open_kwh) AS backlog,
        sum(if(last_day(ordered_in) = month_end, ordered_units::HUGEINT * capacity_kwh, 0)) AS booked,
        sum(if(promised_date <= month_end, open_kwh, 0)) AS overdue
    FROM rests GROUP BY ALL
)
SELECT warehouse_id, strftime(month_end, '%Y-%m') AS year_month, booked / 1e6 AS booked_gwh,
    (lag(backlog, 1, 0) OVER (PARTITION BY warehouse_id ORDER BY month_end) + booked - backlog) / 1e6
        AS served_gwh,
    backlog / 1e6 AS backlog_gwh, overdue / 1e6 AS overdue_gwh
FROM months
