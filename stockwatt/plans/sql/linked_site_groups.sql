-- Groups of sites, by following shared products until no new site is reached.
WITH RECURSIVE runs AS (SELECT * FROM supply_runs WHERE site_weight > 0),
links AS (
    SELECT DISTINCT a.warehouse_id AS one, b.warehouse_id AS other
    FROM runs a JOIN runs b USING (product_id)
),
reached(warehouse_id, member) AS (
    SELECT warehouse_id, warehouse_id FROM runs
    UNION
    SELECT warehouse_id, other FROM reached JOIN links ON member = one
),
members AS (SELECT warehouse_id, min(member) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT warehouse_id) AS group_sites,
        count(DISTINCT product_id) AS group_products
    FROM members JOIN runs USING (warehouse_id) GROUP BY ALL
)
SELECT warehouse_id, group_id, group_sites, group_products FROM members JOIN sizes USING (group_id)
