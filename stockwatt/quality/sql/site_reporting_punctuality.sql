-- Late and re-sent product-days per site and quarter.
WITH days AS (
    SELECT warehouse_id, product_id, stock_date, count(*) AS reports,
        min(make_timestamp(epoch_us(reported_at))::DATE - stock_date) AS delay
    FROM daily_inventory GROUP BY ALL
)
SELECT warehouse_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS quarter_label,
    count(*) AS reported_days, count(*) FILTER (reports > 1) AS resent_days,
    count(*) FILTER (delay > 1) AS late_days, max(delay)::INTEGER AS longest_delay,
    100 * late_days / reported_days AS late_pct
FROM days
GROUP BY warehouse_id, quarter_label
