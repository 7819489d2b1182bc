"""Supply planning: allocation of quarterly totals to sites and days, and inter-site transfers."""

from stockwatt.plans.daily_fact import (
    build_daily_inventory_from_movements,
    build_daily_inventory_from_totals,
)
from stockwatt.plans.network import (
    capacity_capped_site_split,
    linked_site_groups,
    stock_transfer_proposals,
)
from stockwatt.plans.review import (
    learn_day_weights,
    planning_assumption_check,
    supply_plan_coverage,
)
from stockwatt.plans.targets import (
    allocate_totals_to_days,
    plan_vs_actual_by_product,
    product_unit_targets,
    site_unit_split,
)

__all__ = [
    "allocate_totals_to_days",
    "build_daily_inventory_from_movements",
    "build_daily_inventory_from_totals",
    "capacity_capped_site_split",
    "learn_day_weights",
    "linked_site_groups",
    "plan_vs_actual_by_product",
    "planning_assumption_check",
    "product_unit_targets",
    "site_unit_split",
    "stock_transfer_proposals",
    "supply_plan_coverage",
]
