-- A number in time order for each month, quarter and year-month label.
SELECT 'month' AS level, monthname(stock_date) AS label, month(stock_date)::INTEGER AS sort_key
FROM daily_inventory
UNION
SELECT 'quarter', 'Q' || quarter(stock_date) || ' ' || year(stock_date),
    (year(stock_date) * 4 + quarter(stock_date))::INTEGER
FROM daily_inventory
UNION
SELECT 'year_month', strftime(stock_date, '%Y-%m'),
    (year(stock_date) * 12 + month(stock_date))::INTEGER
FROM daily_inventory
