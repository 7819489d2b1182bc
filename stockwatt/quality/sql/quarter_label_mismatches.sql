-- Reports whose stored quarter label is not that of their date.
SELECT 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS true_label,
    quarter_label AS stored_label,
    CASE WHEN quarter_label IS NULL THEN 'missing'
        WHEN regexp_full_match(quarter_label, 'Q[1-4] [0-9]{4}') THEN 'wrong_quarter'
        ELSE 'malformed' END AS kind,
    count(*) AS report_count, count(DISTINCT warehouse_id) AS site_count,
    coalesce(sum(units_shipped), 0)::BIGINT AS units_shipped
FROM daily_inventory
WHERE quarter_label IS DISTINCT FROM true_label
GROUP BY ALL
