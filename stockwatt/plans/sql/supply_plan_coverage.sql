-- Each family's quarterly total, and the steps by which it shrinks to the sites' plans.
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
),
shared AS (
    SELECT family_id, label, sum(total_gwh * plan_share) * 1000000 AS shared,
        sum(if(capacity_kwh > 0, total_gwh * plan_share, 0)) * 1000000 AS rated
    FROM deployments JOIN products USING (family_id) WHERE plan_share >= 0 GROUP BY ALL
),
converted AS (SELECT family_id, label, sum(units * capacity_kwh) AS whole FROM plans GROUP BY ALL),
sited AS (SELECT family_id, label, sum(site_units * capacity_kwh) AS built FROM split GROUP BY ALL)
SELECT family_id, label AS quarter_label, total_gwh::DOUBLE AS total_gwh,
    (total_gwh * 1000000 - coalesce(shared, 0)) / 1e6 AS unshared_gwh,
    coalesce(shared - rated, 0) / 1e6 AS unrated_gwh,
    (coalesce(rated, 0) - coalesce(whole, 0)) / 1e6 AS leftover_gwh,
    (coalesce(whole, 0) - coalesce(built, 0)) / 1e6 AS unbuilt_gwh,
    coalesce(built, 0) / 1e6 AS planned_gwh
FROM deployments
LEFT JOIN shared USING (family_id, label)
LEFT JOIN converted USING (family_id, label)
LEFT JOIN sited USING (family_id, label)
WHERE total_gwh >= 0
