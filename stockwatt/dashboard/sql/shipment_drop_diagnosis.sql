-- Quarters in which a family shipped less, and whether production kept up.
WITH sums AS (
    SELECT family_id, 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label,
        year(stock_date) * 4 + quarter(stock_date) AS number,
        coalesce(sum(units_shipped::HUGEINT * capacity_kwh), 0) AS shipped,
        coalesce(sum(units_produced::HUGEINT * capacity_kwh), 0) AS produced
    FROM daily_inventory JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT q.family_id, q.label AS quarter_label, q.shipped / 1e6 AS shipped_gwh,
    p.shipped / 1e6 AS previous_gwh, 100 * (p.shipped - q.shipped) / p.shipped AS drop_pct,
    (q.produced - q.shipped) / 1e6 AS surplus_gwh,
    if(q.produced >= q.shipped, 'demand', 'supply') AS cause
FROM sums q JOIN sums p ON p.family_id = q.family_id AND p.number = q.number - 1
WHERE p.shipped > 0 AND p.shipped > q.shipped
