-- Production minus shipments per product and quarter, and its running sum.
WITH sums AS (
    SELECT product_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        (year(stock_date) * 4 + quarter(stock_date))::INTEGER AS sort_key,
        coalesce(sum(units_produced), 0)::BIGINT AS produced,
        coalesce(sum(units_shipped), 0)::BIGINT AS shipped
    FROM daily_inventory GROUP BY ALL
)
SELECT product_id, label AS quarter_label, sort_key, produced, shipped,
    produced - shipped AS surplus,
    (sum(surplus) OVER (PARTITION BY product_id ORDER BY sort_key))::BIGINT AS cumulative_surplus
FROM sums
