-- Demand shared by weight under caps: a run is full if its own level does not meet the demand.
WITH deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
years AS (SELECT DISTINCT cal_year FROM deployments),
active AS (
    SELECT run_id, warehouse_id, product_id, site_weight, cal_year,
        capacity_gwh / 4 / count(*) OVER (PARTITION BY warehouse_id, cal_year) AS cap_gwh
    FROM supply_runs JOIN warehouses USING (warehouse_id) JOIN years ON from_year <= cal_year
    WHERE site_weight > 0 AND capacity_gwh > 0
),
runs AS (
    SELECT active.*, label, (total_gwh * plan_share)::DOUBLE AS demand
    FROM deployments JOIN products USING (family_id) JOIN active USING (product_id, cal_year)
    WHERE total_gwh > 0 AND plan_share > 0
),
tested AS (
    SELECT r.*, r.demand >= (
        SELECT sum(least(o.cap_gwh, r.cap_gwh / r.site_weight * o.site_weight))
        FROM runs o WHERE o.product_id = r.product_id AND o.label = r.label
    ) AS is_full
    FROM runs r
)
SELECT run_id, label AS quarter_label, warehouse_id, product_id, cap_gwh,
    if(
        is_full,
        cap_gwh,
        site_weight * (demand - sum(if(is_full, cap_gwh, 0)) OVER pool)
            / sum(site_weight) FILTER (NOT is_full) OVER pool
    ) AS allocated_gwh
FROM tested
WINDOW pool AS (PARTITION BY product_id, label)
