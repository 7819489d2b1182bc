-- Each site's shipped energy in every period of seven days.
WITH kept AS (
    SELECT DISTINCT *,
        lower(trim(movement_type, ' ')) AS kind,
        make_timestamp(epoch_us(moved_at))::DATE AS day
    FROM stock_movements
    WHERE product_id IS NOT NULL AND units IS NOT NULL
        AND kind IN ('shipped')
),
periods AS (SELECT *, day + unnest(range(7))::INTEGER AS period_end FROM kept)
SELECT warehouse_id, period_end, count(*) AS shipment_count,
    sum(units::HUGEINT * capacity_kwh)::DOUBLE AS shipped_kwh
FROM periods JOIN products USING (product_id)
WHERE capacity_kwh IS NOT NULL
GROUP BY ALL
