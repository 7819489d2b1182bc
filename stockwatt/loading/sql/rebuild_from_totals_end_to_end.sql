-- Rows and flows per quarter and known site that the quarterly plan calls for.
WITH deployments AS (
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
)
SELECT label AS quarter_label, warehouse_id,
    sum((quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start)::BIGINT AS fact_rows,
    sum(site_units)::BIGINT AS units_shipped,
    sum(site_units * 105 // 100)::BIGINT AS units_produced,
    sum(site_units * 110 // 100)::BIGINT AS units_received
FROM split JOIN warehouses USING (warehouse_id)
GROUP BY ALL
