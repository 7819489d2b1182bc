-- What remains of each produced lot after first-in, first-out shipping, by age.
WITH kept AS (
    SELECT DISTINCT *,
        lower(trim(movement_type, ' ')) AS kind,
        make_timestamp(epoch_us(moved_at))::DATE AS day
    FROM stock_movements
    WHERE product_id IS NOT NULL AND units IS NOT NULL
        AND kind IN ('produced', 'shipped')
),
lots AS (
    SELECT *,
        sum(if(kind = 'produced', units, 0)) OVER (pair ORDER BY moved_at, movement_id)
            - sum(if(kind = 'shipped', units, 0)) OVER pair AS unshipped,
        (SELECT make_timestamp(epoch_us(max(moved_at)))::DATE FROM stock_movements) - day AS age
    FROM kept WHERE units > 0
    WINDOW pair AS (PARTITION BY warehouse_id, product_id)
)
SELECT warehouse_id, product_id,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
        ELSE '91+' END AS age_band,
    sum(least(units, unshipped))::BIGINT AS remaining_units,
    remaining_units * capacity_kwh::DOUBLE * 290 AS value_usd
FROM lots LEFT JOIN products USING (product_id)
WHERE kind = 'produced' AND unshipped > 0
GROUP BY warehouse_id, product_id, age_band, capacity_kwh
