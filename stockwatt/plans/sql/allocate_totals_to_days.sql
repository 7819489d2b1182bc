-- Each family's quarterly total in MWh, spread over its days by weight.
WITH deployments AS (
    SELECT *,
        quarter_name || ' ' || cal_year AS label,
        make_date(cal_year, first_month, 1) AS quarter_start
    FROM quarterly_deployments
    JOIN (VALUES ('Q1', 1), ('Q2', 4), ('Q3', 7), ('Q4', 10)) q(quarter_name, first_month)
        USING (quarter_name)
),
totals AS (
    SELECT family_id AS series, family_id, quarter_start, (total_gwh * 1000)::HUGEINT AS amount
    FROM deployments WHERE total_gwh >= 0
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
)
SELECT series AS family_id, plan_date, shipped AS shipped_mwh, produced AS produced_mwh,
    received AS received_mwh, least(shipped, produced, received) < 0 AS went_negative
FROM spread
