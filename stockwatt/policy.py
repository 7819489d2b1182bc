"""Company planning assumptions shared by all jobs."""

from decimal import Decimal

# Share of quarterly energy, and unit capacity in GWh, for each storage type.
UTILITY_SHARE = Decimal("0.90")
RESIDENTIAL_SHARE = Decimal("0.10")
UTILITY_UNIT_GWH = Decimal("0.0039")
RESIDENTIAL_UNIT_GWH = Decimal("0.0000135")

# Planned volume of each flow as a multiple of planned shipments.
FLOW_FACTORS = {
    "shipped": Decimal("1.00"),
    "produced": Decimal("1.05"),
    "received": Decimal("1.10"),
}

# Quarterly opening stock and safety stock (the alert threshold), in days of average demand.
OPENING_COVER_DAYS = 9
SAFETY_COVER_DAYS = 7

# Opening and safety stock under the legacy rule, as shares of quarterly volume.
OPENING_VOLUME_SHARE = Decimal("0.12")
SAFETY_VOLUME_SHARE = Decimal("0.07")

# Maximum share of days on which an alert can fire without causing alert fatigue.
TOLERATED_ALERT_RATE = Decimal("0.013")

# A site's storage capacity as a share of its annual output.
STORAGE_SHARE = Decimal("0.04")

# Default cost of stored energy when a product-specific cost is unused or unknown.
BLENDED_USD_PER_KWH = Decimal("290")
