"""Columns, keys and column length limits of the input tables. Schemas are never inferred."""

PAIR_KEYS = ("warehouse_id", "product_id")
PAIR_DAY_KEYS = (*PAIR_KEYS, "stock_date")
PAIR_QUARTER_KEYS = (*PAIR_KEYS, "quarter_start")
FAMILY_QUARTER_KEYS = ("family_id", "quarter_start")

FLOWS = ("received", "produced", "shipped")
FLOW_COLUMNS = tuple(f"units_{flow}" for flow in FLOWS)

# Measures that a warehouse reports per product and day.
MEASURE_COLUMNS = (
    *FLOW_COLUMNS,
    "closing_stock",
    "reorder_flag",
    "capacity_utilization_pct",
)
MEASURES_SCHEMA = """
    units_received int, units_produced int, units_shipped int, closing_stock int,
    reorder_flag boolean, capacity_utilization_pct decimal(6,2)
"""

INPUT_SCHEMAS = {
    "warehouses": """
        warehouse_id string, warehouse_name string, state_name string, country string,
        primary_product string, capacity_gwh decimal(10,2), status string, opened_year int
    """,
    "products": """
        product_id string, product_name string, product_type string, capacity_kwh decimal(10,2),
        unit_weight_tons decimal(10,3), family_id bigint, plan_share decimal(5,4)
    """,
    "quarterly_deployments": """
        family_id bigint, quarter_name string, cal_year int, total_gwh decimal(10,2)
    """,
    "supply_runs": """
        run_id bigint, warehouse_id string, product_id string, site_weight int, from_year int
    """,
    "day_weights": """
        family_id bigint, plan_date date, shipped_weight decimal(4,2),
        produced_weight decimal(4,2), received_weight decimal(4,2)
    """,
    "daily_inventory": f"""
        report_id bigint, stock_date date, quarter_label string, warehouse_id string,
        product_id string, {MEASURES_SCHEMA}, reported_at timestamp
    """,
    "inventory_uploads": "line_id bigint, file_name string, line_no int, line_text string",
    "inventory_corrections": f"""
        correction_id bigint, stock_date date, warehouse_id string, product_id string,
        is_delete boolean, {MEASURES_SCHEMA}, issued_at timestamp
    """,
    "stock_movements": """
        movement_id bigint, warehouse_id string, product_id string, movement_type string,
        units int, order_id bigint, moved_at timestamp, logged_at timestamp, note string
    """,
    "customer_orders": """
        order_line_id bigint, order_id bigint, warehouse_id string, product_id string,
        ordered_units int, promised_date date, ordered_at timestamp
    """,
    "product_costs": "cost_id bigint, product_id string, valid_from date, usd_per_kwh decimal(8,2)",
    "holidays": "country string, holiday_date date, holiday_name string",
}

MASTER_TABLES = ("warehouses", "products", "quarterly_deployments")
STAR_INPUTS = (*MASTER_TABLES, "daily_inventory")

# Columns that should uniquely identify a row in each table.
BUSINESS_KEYS = {
    "warehouses": ("warehouse_id",),
    "products": ("product_id",),
    "quarterly_deployments": ("family_id", "quarter_name", "cal_year"),
    "daily_inventory": PAIR_DAY_KEYS,
    "inventory_corrections": ("correction_id",),
    "stock_movements": ("movement_id",),
    "product_costs": ("product_id", "valid_from"),
}

# Star schema length limits: characters for strings, digits before the decimal point for numbers.
MAX_COLUMN_LENGTHS = {
    "warehouses": {
        "warehouse_id": 10,
        "warehouse_name": 100,
        "state_name": 50,
        "country": 50,
        "primary_product": 50,
        "capacity_gwh": 8,
        "status": 20,
    },
    "products": {
        "product_id": 10,
        "product_name": 50,
        "product_type": 20,
        "capacity_kwh": 8,
        "unit_weight_tons": 7,
    },
    "quarterly_deployments": {"quarter_name": 5, "total_gwh": 8},
    "daily_inventory": {
        "quarter_label": 10,
        "warehouse_id": 10,
        "product_id": 10,
        "capacity_utilization_pct": 4,
    },
}

# The only nullable columns in the star schema.
OPTIONAL_COLUMNS = {"products": ("family_id", "plan_share")}
