-- Each family's cumulative shipments against an even pace toward its target.
WITH deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
days AS (
    SELECT *, ((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start) AS n,
        unnest(range(quarter_start, quarter_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM deployments WHERE total_gwh > 0
),
shipped AS (
    SELECT family_id, stock_date AS day, sum(units_shipped::HUGEINT * capacity_kwh) AS kwh
    FROM daily_inventory JOIN products USING (product_id) GROUP BY ALL
),
paced AS (
    SELECT *, day - quarter_start + 1 AS elapsed,
        coalesce(sum(kwh) OVER (PARTITION BY family_id, label ORDER BY day), 0) AS so_far
    FROM days LEFT JOIN shipped USING (family_id, day)
)
SELECT family_id, day AS pace_date, so_far / 1e6 AS shipped_to_date_gwh,
    total_gwh * elapsed / n AS due_to_date_gwh, so_far / 1e4 / total_gwh AS pct_of_target,
    so_far * n >= total_gwh * elapsed * 1000000 AS on_pace
FROM paced
WHERE day <= (SELECT max(stock_date) FROM daily_inventory)
