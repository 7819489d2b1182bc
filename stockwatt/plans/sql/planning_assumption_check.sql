-- Assumed and observed ratios to shipped energy, per quarter.
WITH rated AS (
    SELECT *, lower(trim(product_type, ' ')) AS kind, units_shipped::HUGEINT * capacity_kwh AS kwh
    FROM daily_inventory JOIN products USING (product_id)
),
sums AS (
    SELECT 'Q' || quarter(stock_date) || ' ' || year(stock_date) AS label, sum(kwh) AS shipped,
        sum(units_produced::HUGEINT * capacity_kwh) AS produced,
        sum(units_received::HUGEINT * capacity_kwh) AS received,
        sum(kwh) FILTER (kind = 'utility') AS utility,
        sum(kwh) FILTER (kind = 'residential') AS residential
    FROM rated GROUP BY ALL
)
SELECT label AS quarter_label,
    unnest(['production', 'receipts', 'utility', 'residential']) AS assumption,
    unnest([105, 110, 90, 10])::DOUBLE AS assumed_pct,
    100 * unnest([coalesce(part, 0) FOR part IN [produced, received, utility, residential]])
        / nullif(shipped, 0) AS observed_pct
FROM sums
