-- Runs of unreported days between two reports of a pair.
WITH covered AS (SELECT DISTINCT warehouse_id, product_id, stock_date FROM daily_inventory)
SELECT warehouse_id, product_id, stock_date + 1 AS gap_start,
    lead(stock_date) OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date) - 1
        AS gap_end,
    (gap_end - stock_date)::INTEGER AS missing_days
FROM covered
QUALIFY missing_days > 0
