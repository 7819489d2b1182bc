-- Ordered against shipped units per order and product.
WITH ordered AS (
    SELECT order_id, product_id, sum(ordered_units) AS asked, max(promised_date) AS promised
    FROM (SELECT DISTINCT * FROM customer_orders)
    WHERE product_id IS NOT NULL AND ordered_units > 0 GROUP BY ALL
),
shipped AS (
    SELECT order_id, product_id, sum(units) AS sent, max(moved_at) AS moved
    FROM (SELECT DISTINCT * FROM stock_movements)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND units IS NOT NULL
        AND lower(trim(movement_type, ' ')) = 'shipped'
    GROUP BY ALL
)
SELECT order_id, product_id, coalesce(asked, 0)::BIGINT AS ordered_units,
    coalesce(sent, 0)::BIGINT AS shipped_units, promised AS last_promised_date,
    moved AS last_moved_at,
    CASE
        WHEN asked IS NULL THEN 'unordered'
        WHEN shipped_units <= 0 THEN 'open'
        WHEN sent < asked THEN 'partial'
        WHEN sent = asked THEN 'complete'
        ELSE 'over'
    END AS status
FROM ordered FULL JOIN shipped USING (order_id, product_id)
