-- Each product's part of its family's quarterly total, in energy and whole units.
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
)
SELECT product_id, label AS quarter_label, family_id,
    (total_gwh * plan_share)::DOUBLE AS target_gwh, units::BIGINT AS target_units,
    ((total_gwh * plan_share)::DECIMAL(24, 6) * 1000000 - units * capacity_kwh)::DOUBLE
        AS leftover_kwh
FROM plans
