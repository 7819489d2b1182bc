-- Received, produced and shipped energy for every month in the reported span.
WITH numbered AS (
    SELECT *, year(stock_date) * 12 + month(stock_date) AS number FROM daily_inventory
),
months AS (SELECT unnest(generate_series(min(number), max(number))) AS number FROM numbered),
known AS (SELECT * FROM numbered JOIN products USING (product_id))
SELECT printf('%04d-%02d', (number - 1) // 12, (number - 1) % 12 + 1) AS year_month,
    number::INTEGER AS sort_key, count(report_id) AS report_count,
    coalesce(sum(units_received::HUGEINT * capacity_kwh), 0) / 1e6 AS received_gwh,
    coalesce(sum(units_produced::HUGEINT * capacity_kwh), 0) / 1e6 AS produced_gwh,
    coalesce(sum(units_shipped::HUGEINT * capacity_kwh), 0) / 1e6 AS shipped_gwh
FROM months LEFT JOIN known USING (number)
GROUP BY number
