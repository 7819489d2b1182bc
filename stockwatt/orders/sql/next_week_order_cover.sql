-- Open lines due within a week, against the stock that is left after the last scanner event.
WITH shipments AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(moved_at))::DATE AS day FROM stock_movements
    WHERE units IS NOT NULL AND lower(trim(movement_type, ' ')) = 'shipped'
),
lines AS (
    SELECT DISTINCT * FROM customer_orders
    WHERE product_id IS NOT NULL AND ordered_units > 0 AND promised_date IS NOT NULL
),
net AS (SELECT order_id, product_id, sum(units) AS shipped FROM shipments GROUP BY ALL),
rests AS (
    SELECT *,
        least(greatest(sum(ordered_units) OVER turn - greatest(shipped, 0), 0), ordered_units)::BIGINT
            AS open_units
    FROM lines LEFT JOIN net USING (order_id, product_id)
    WINDOW turn AS (PARTITION BY order_id, product_id ORDER BY promised_date, order_line_id)
),
changes AS (
    SELECT DISTINCT *, lower(trim(movement_type, ' ')) AS kind,
        units::BIGINT * if(kind = 'produced', 1, -1) AS change
    FROM stock_movements WHERE units IS NOT NULL AND kind IN ('produced', 'shipped')
),
stocks AS (
    SELECT warehouse_id, product_id,
        list_reduce(list_prepend(0, list(change ORDER BY moved_at, movement_id)),
            lambda held, step: greatest(held + step, 0)) AS stock
    FROM changes GROUP BY ALL
),
shortfalls AS (
    SELECT *,
        least(greatest(sum(open_units) OVER turn - coalesce(stock, 0), 0), open_units)::BIGINT
            AS short_units
    FROM rests LEFT JOIN stocks USING (warehouse_id, product_id)
    WHERE open_units > 0 AND promised_date - 7
        <= (SELECT make_timestamp(epoch_us(max(moved_at)))::DATE FROM stock_movements)
    WINDOW turn AS (PARTITION BY warehouse_id, product_id ORDER BY promised_date, order_line_id)
)
SELECT order_line_id, order_id, warehouse_id, product_id, promised_date, open_units,
    open_units - short_units AS covered_units, short_units,
    short_units * capacity_kwh::DOUBLE * 290 AS short_usd
FROM shortfalls LEFT JOIN products USING (product_id)
