-- Size, date range, coverage and lateness of the daily reports.
WITH delayed AS (
    SELECT *, make_timestamp(epoch_us(reported_at))::DATE - stock_date AS delay FROM daily_inventory
)
SELECT count(*) AS row_count, min(stock_date) AS first_date, max(stock_date) AS last_date,
    count(DISTINCT stock_date) AS date_count, count(DISTINCT warehouse_id) AS site_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT (warehouse_id, product_id)) AS pair_count,
    count(*) FILTER (delay > 1) AS late_rows, max(delay)::INTEGER AS longest_delay
FROM delayed
