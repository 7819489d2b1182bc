-- Each reported date, with the first of the two batches that holds it.
SELECT strftime(stock_date, '%Y-%m-%d') AS date_key, stock_date AS full_date,
    'Q' || quarter(stock_date) || ' ' || year(stock_date) AS quarter_label,
    isodow(stock_date) > 5 AS is_weekend,
    min(if(epoch_us(reported_at) < epoch_us(TIMESTAMP '2026-01-01'), 1, 2)) AS added_in_batch
FROM daily_inventory
GROUP BY stock_date
