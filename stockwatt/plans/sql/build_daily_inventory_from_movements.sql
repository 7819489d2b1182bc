-- The daily fact from scanner events, with stock rolled one day after the other.
WITH RECURSIVE kept AS (
    SELECT DISTINCT *,
        lower(trim(movement_type, ' ')) AS kind,
        make_timestamp(epoch_us(moved_at))::DATE AS day
    FROM stock_movements
    WHERE product_id IS NOT NULL AND units IS NOT NULL
        AND kind IN ('received', 'produced', 'shipped')
),
quarters AS (
    SELECT warehouse_id, product_id, date_trunc('quarter', day)::DATE AS quarter_start,
        greatest(sum(if(kind = 'shipped', units, 0)), 0) AS amount
    FROM kept GROUP BY ALL
),
calendar AS (
    SELECT *, ((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start) AS n,
        unnest(range(quarter_start, quarter_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM quarters
),
days AS MATERIALIZED (
    SELECT warehouse_id, product_id, quarter_start, day, amount, n,
        sum(if(kind = 'received', units, 0))::BIGINT AS received,
        sum(if(kind = 'produced', units, 0))::BIGINT AS produced,
        sum(if(kind = 'shipped', units, 0))::BIGINT AS shipped
    FROM calendar LEFT JOIN kept USING (warehouse_id, product_id, day)
    GROUP BY ALL
),
rolled(warehouse_id, product_id, quarter_start, day, stock) AS (
    SELECT warehouse_id, product_id, quarter_start, day,
        greatest(0, 9 * amount // n + produced - shipped)
    FROM days WHERE day = quarter_start
    UNION ALL
    SELECT warehouse_id, product_id, quarter_start, d.day, greatest(0, stock + produced - shipped)
    FROM rolled r JOIN days d USING (warehouse_id, product_id, quarter_start)
    WHERE d.day = r.day + 1
),
measured AS (
    SELECT *,
        (capacity_gwh * 100)::HUGEINT * 40000 // nullif(capacity_kwh * 100, 0)::HUGEINT AS fits,
        if(fits < 1, 1, fits) AS room,
        least(stock, room) * 10000 // room AS points, least(stock, room) * 10000 % room AS excess
    FROM days
    JOIN rolled USING (warehouse_id, product_id, quarter_start, day)
    LEFT JOIN warehouses USING (warehouse_id)
    LEFT JOIN products USING (product_id)
)
SELECT day AS stock_date, 'Q' || quarter(day) || ' ' || year(day) AS quarter_label,
    warehouse_id, product_id, received AS units_received, produced AS units_produced,
    shipped AS units_shipped, stock::BIGINT AS closing_stock,
    stock < 7 * amount // n AS reorder_flag,
    ((points + if(2 * excess = room, points % 2, (2 * excess > room)::INTEGER))::INTEGER * 0.01)
        ::DECIMAL(6, 2) AS capacity_utilization_pct
FROM measured
