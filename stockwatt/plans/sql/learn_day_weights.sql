-- Each planned day's weights from the sum of the family's pairs' mean energy on that weekday.
WITH deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
counting AS (
    SELECT * FROM daily_inventory
    QUALIFY report_id = max(report_id) OVER (PARTITION BY warehouse_id, product_id, stock_date)
),
flows AS (
    SELECT family_id, warehouse_id, product_id, isodow(stock_date) AS weekday,
        (capacity_kwh * 100)::HUGEINT AS size,
        unnest(['shipped', 'produced', 'received']) AS flow,
        unnest([units_shipped, units_produced, units_received]) AS units
    FROM counting JOIN products USING (product_id) WHERE capacity_kwh > 0
),
means AS (
    SELECT family_id, flow, weekday, size * (sum(units) * 1000000 // count(*)) AS energy
    FROM flows WHERE units >= 0 GROUP BY family_id, flow, weekday, warehouse_id, product_id, size
),
sums AS (SELECT family_id, flow, weekday, sum(energy) AS energy FROM means GROUP BY ALL),
weights AS (
    SELECT *, energy * count(*) OVER week AS part, sum(energy) OVER week AS whole,
        (((200 * part + whole) // nullif(2 * whole, 0))::INTEGER * 0.01)::DECIMAL(4, 2) AS weight
    FROM sums
    WINDOW week AS (PARTITION BY family_id, flow)
),
days AS (
    SELECT family_id,
        unnest(range(quarter_start, quarter_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM deployments
)
SELECT d.family_id, day AS plan_date,
    max(weight) FILTER (flow = 'shipped') AS shipped_weight,
    max(weight) FILTER (flow = 'produced') AS produced_weight,
    max(weight) FILTER (flow = 'received') AS received_weight
FROM days d LEFT JOIN weights w ON w.family_id = d.family_id AND weekday = isodow(day)
GROUP BY ALL
