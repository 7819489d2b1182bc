-- The share of reports with an alert, per quarter and overall.
WITH dated AS (
    SELECT *, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label FROM daily_inventory
)
SELECT coalesce(label, 'ALL') AS period, count(*) AS total_rows,
    count(*) FILTER (reorder_flag) AS alert_rows,
    ((2000 * alert_rows + total_rows) // nullif(2 * total_rows, 0)) / 10 AS rate_pct
FROM dated
GROUP BY ROLLUP (label)
