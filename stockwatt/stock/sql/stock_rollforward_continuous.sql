-- Stock rolled one scanner event after the other, from 0.
WITH RECURSIVE kept AS (
    SELECT DISTINCT *,
        lower(trim(movement_type, ' ')) AS kind,
        make_timestamp(epoch_us(moved_at))::DATE AS day
    FROM stock_movements
    WHERE product_id IS NOT NULL AND units IS NOT NULL
        AND kind IN ('produced', 'shipped')
),
steps AS MATERIALIZED (
    SELECT movement_id, warehouse_id, product_id, moved_at,
        units::BIGINT * if(kind = 'produced', 1, -1) AS stock_change,
        row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY moved_at, movement_id)
            AS step
    FROM kept
),
rolled(warehouse_id, product_id, step, stock_after, unmet_units) AS (
    SELECT DISTINCT warehouse_id, product_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM steps
    UNION ALL
    SELECT warehouse_id, product_id, s.step, greatest(0, stock_after + stock_change),
        greatest(0, -stock_after - stock_change)
    FROM rolled r JOIN steps s USING (warehouse_id, product_id)
    WHERE s.step = r.step + 1
)
SELECT movement_id, warehouse_id, product_id, moved_at, stock_change, stock_after, unmet_units
FROM rolled JOIN steps USING (warehouse_id, product_id, step)
