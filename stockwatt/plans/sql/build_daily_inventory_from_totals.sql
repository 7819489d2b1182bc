-- The planned daily fact, with stock rolled one day after the other.
WITH RECURSIVE deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
plans AS (
    SELECT *,
        (total_gwh * 100)::HUGEINT * (plan_share * 10000)::HUGEINT * 100
            // (capacity_kwh * 100)::HUGEINT AS units
    FROM deployments JOIN products USING (family_id)
    WHERE total_gwh >= 0 AND plan_share >= 0 AND capacity_kwh > 0
),
runs AS (
    SELECT *, coalesce(site_weight > 0 AND from_year <= cal_year, false) AS is_active
    FROM plans JOIN supply_runs USING (product_id)
),
floored AS (
    SELECT *,
        if(is_active, units * site_weight // sum(site_weight) FILTER (is_active) OVER pool, 0)
            AS part,
        max(run_id) FILTER (is_active) OVER pool AS last_run
    FROM runs
    WINDOW pool AS (PARTITION BY product_id, label)
),
split AS (
    SELECT *, if(run_id = last_run, units - (sum(part) OVER pool - part), part) AS site_units
    FROM floored
    WINDOW pool AS (PARTITION BY product_id, label)
),
totals AS (
    SELECT run_id AS series, warehouse_id, product_id, family_id, quarter_start,
        site_units AS amount, ((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start) AS n
    FROM split
),
calendar AS (
    SELECT *,
        unnest(range(quarter_start, quarter_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE
            AS plan_date
    FROM totals
),
flows AS (
    SELECT series, quarter_start, plan_date,
        unnest(['shipped', 'produced', 'received']) AS flow,
        unnest([amount, amount * 105 // 100, amount * 110 // 100]) AS flow_total,
        unnest([shipped_weight, produced_weight, received_weight]) AS stated
    FROM calendar LEFT JOIN day_weights USING (family_id, plan_date)
),
weighted AS (
    SELECT *, (greatest(coalesce(stated, 1), 0.1) * 100)::HUGEINT AS weight,
        sum(weight) OVER (PARTITION BY series, quarter_start, flow) AS weights,
        flow_total * weight // weights AS whole, flow_total * weight % weights AS rest
    FROM flows
),
rounded AS (
    SELECT *, whole + if(2 * rest = weights, whole % 2, (2 * rest > weights)::INTEGER) AS share
    FROM weighted
),
settled AS (
    SELECT *, flow_total - sum(share) OVER (PARTITION BY series, quarter_start, flow) AS drift,
        share + if(plan_date = quarter_start, drift, 0) AS value
    FROM rounded
),
spread AS (
    SELECT series, quarter_start, plan_date,
        (sum(value) FILTER (flow = 'shipped'))::BIGINT AS shipped,
        (sum(value) FILTER (flow = 'produced'))::BIGINT AS produced,
        (sum(value) FILTER (flow = 'received'))::BIGINT AS received
    FROM settled GROUP BY ALL
),
days AS MATERIALIZED (
    SELECT * EXCLUDE (family_id), plan_date AS day
    FROM spread JOIN totals USING (series, quarter_start)
),
rolled(warehouse_id, product_id, quarter_start, day, stock) AS (
    SELECT warehouse_id, product_id, quarter_start, day,
        greatest(0, 9 * amount // n + produced - shipped)
    FROM days WHERE day = quarter_start
    UNION ALL
    SELECT warehouse_id, product_id, quarter_start, d.day, greatest(0, stock + produced - shipped)
    FROM rolled r JOIN days d USING (warehouse_id, product_id, quarter_start)
    WHERE d.day = r.day + 1
),
measured AS (
    SELECT *,
        (capacity_gwh * 100)::HUGEINT * 40000 // nullif(capacity_kwh * 100, 0)::HUGEINT AS fits,
        if(fits < 1, 1, fits) AS room,
        least(stock, room) * 10000 // room AS points, least(stock, room) * 10000 % room AS excess
    FROM days
    JOIN rolled USING (warehouse_id, product_id, quarter_start, day)
    LEFT JOIN warehouses USING (warehouse_id)
    LEFT JOIN products USING (product_id)
)
SELECT day AS stock_date, 'Q' || quarter(day) || ' ' || year(day) AS quarter_label,
    warehouse_id, product_id, received AS units_received, produced AS units_produced,
    shipped AS units_shipped, stock::BIGINT AS closing_stock,
    stock < 7 * amount // n AS reorder_flag,
    ((points + if(2 * excess = room, points % 2, (2 * excess > room)::INTEGER))::INTEGER * 0.01)
        ::DECIMAL(6, 2) AS capacity_utilization_pct
FROM measured
