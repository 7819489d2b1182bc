-- Each pair's scanned flows per UTC day.
WITH kept AS (
    SELECT DISTINCT *,
        lower(trim(movement_type, ' ')) AS kind,
        make_timestamp(epoch_us(moved_at))::DATE AS day
    FROM stock_movements
    WHERE product_id IS NOT NULL AND units IS NOT NULL
        AND kind IN ('received', 'produced', 'shipped')
)
SELECT warehouse_id, product_id, day AS flow_date,
    sum(if(kind = 'received', units, 0))::BIGINT AS units_received,
    sum(if(kind = 'produced', units, 0))::BIGINT AS units_produced,
    sum(if(kind = 'shipped', units, 0))::BIGINT AS units_shipped,
    count(*) AS movement_count
FROM kept GROUP BY ALL
