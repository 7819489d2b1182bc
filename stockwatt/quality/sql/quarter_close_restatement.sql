-- Units shipped per quarter at its close, and the changes that came afterwards.
WITH counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
deciding AS (
    SELECT * FROM inventory_corrections
    QUALIFY row_number() OVER (
        PARTITION BY stock_date, warehouse_id, product_id
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
timely AS (
    SELECT * FROM daily_inventory
    WHERE make_timestamp(epoch_us(reported_at))::DATE - 2
        < date_trunc('quarter', stock_date) + INTERVAL 3 MONTH
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
days AS (
    SELECT stock_date, t.report_id IS NOT NULL AS was_known,
        coalesce(t.units_shipped, 0)::BIGINT AS closed,
        coalesce(r.units_shipped, 0)::BIGINT AS reported,
        CASE WHEN is_delete IS NULL THEN reported WHEN is_delete THEN 0
            ELSE coalesce(c.units_shipped, 0) END AS settled
    FROM counting r
    LEFT JOIN timely t USING (warehouse_id, product_id, stock_date)
    FULL JOIN deciding c USING (warehouse_id, product_id, stock_date)
)
SELECT 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS quarter_label,
    sum(closed)::BIGINT AS units_at_close, sum(if(was_known, 0, reported))::BIGINT AS late_units,
    sum(if(was_known, reported - closed, 0))::BIGINT AS resent_units,
    sum(settled - reported)::BIGINT AS corrected_units, sum(settled)::BIGINT AS final_units,
    100 * (final_units - units_at_close) / nullif(units_at_close, 0) AS restated_pct
FROM days
GROUP BY quarter_label
