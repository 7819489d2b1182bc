-- The units of each due line that had shipped by its promised date, after the lines before it.
WITH shipments AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(moved_at))::DATE AS day FROM stock_movements
    WHERE units IS NOT NULL AND lower(trim(movement_type, ' ')) = 'shipped'
),
lines AS (
    SELECT DISTINCT * FROM customer_orders
    WHERE product_id IS NOT NULL AND ordered_units > 0 AND promised_date
        <= (SELECT make_timestamp(epoch_us(max(moved_at)))::DATE FROM stock_movements)
),
served AS (
    SELECT *,
        (
            SELECT coalesce(sum(units), 0) FROM shipments s
            WHERE s.order_id = l.order_id AND s.product_id = l.product_id AND day <= promised_date
        ) AS shipped,
        sum(ordered_units) OVER turn - ordered_units AS ahead
    FROM lines l
    WINDOW turn AS (PARTITION BY order_id, product_id ORDER BY promised_date, order_line_id)
),
timely AS (SELECT *, least(greatest(shipped - ahead, 0), ordered_units) AS on_time FROM served)
SELECT warehouse_id, product_id,
    'Q' || quarter(promised_date) || ' ' || year(promised_date) AS quarter_label,
    count(*) AS line_count, count(*) FILTER (on_time = ordered_units) AS full_lines,
    sum(ordered_units)::BIGINT AS ordered_units, sum(on_time)::BIGINT AS on_time_units,
    100 * sum(on_time) / sum(ordered_units) AS fill_rate_pct
FROM timely GROUP BY ALL
