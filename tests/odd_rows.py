"""Small synthetic input tables covering the data quality issues found in real feeds.

Values have low cardinality, so ties, rounding midpoints, zero totals and duplicate keys are common.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import utc_timestamp, product, report, site, supply_run

SITE_IDS = [f"W{number}" for number in range(1, 13)] + [
    "P1",
    "W-FAR-TOO-LONG",
    "",
    "É😀",
]
PRODUCT_IDS = [f"P{number}" for number in range(1, 9)] + ["W1", "P-FAR-TOO-LONG"]
UNKNOWN_SITE_IDS = ["w1", " W2 ", "W404", "é😀"]
UNKNOWN_PRODUCT_IDS = ["p1", "P404"]
PAIRS = [
    (w, p)
    for w in SITE_IDS + UNKNOWN_SITE_IDS
    for p in PRODUCT_IDS + UNKNOWN_PRODUCT_IDS
]
NAMES = [
    "Depot",
    "depot ",
    "",
    "  ",
    'Hall "B", East',
    "Gate\r\n2",
    "back\\",
    "Ａ倉庫",
    "😀" * 30,
]
INT_LIMITS = [-(2**31), 2**31 - 1]

VALID_LINE = "2026-03-31,Q1 2026,W1,P1,1,2,3,4,True,5.5".split(",")
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        " 7 ",
        "\t7",
        "7\n",
        "7\r",
        "-0",
        "007",
        "+7",
        "7.0",
        "7.",
        ".5",
        "1e3",
        "٣",
        "NaN",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 50 + "1",
        "9" * 50,
    ],
    *[
        "9999.994",
        "9999.995",
        "-9999.995",
        "0.005",
        "-0.005",
        "-0.001",
        "1.004" + "9" * 60,
    ],
    *["TRUE", "fAlSe", "yes", "t", "falſe", "😀" * 10, "x" * 11, "date", '"1"'],
    *[
        "2024-02-29",
        "2026-02-29",
        "2026-4-01",
        "01/04/2026",
        "2026-04-01T00",
        "0000-01-01",
    ],
    *["0001-01-01", "1582-10-10", "9999-12-31", "2026-13-01"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, deterministically for a given seed."""
    rng = _DataGenerator(seed)
    reports = _generate_reports(rng)
    return {
        "warehouses": _generate_sites(rng),
        "products": _generate_products(rng),
        "quarterly_deployments": _generate_deployments(rng),
        "supply_runs": _generate_supply_runs(rng),
        "day_weights": _generate_day_weights(rng),
        "daily_inventory": reports,
        "inventory_uploads": _generate_uploads(rng),
        "inventory_corrections": _generate_corrections(rng, reports),
        "stock_movements": _generate_movements(rng),
        "product_costs": _generate_costs(rng),
        "holidays": _generate_holidays(rng),
        "customer_orders": _generate_orders(rng),
    }


class _DataGenerator(Random):
    def mostly(self, default, *edge_cases, share=0.12):
        return self.choice([None, *edge_cases]) if self.random() < share else default

    def decimal(self, choices: str) -> Decimal:
        return Decimal(self.choice(choices.split()))

    def day(self, start_date=date(2024, 9, 20), num_days=560) -> date:
        return start_date + timedelta(days=self.randrange(num_days))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        self.shuffle(rows)
        return rows


def _generate_sites(rng):
    return [
        site(
            warehouse_id,
            warehouse_name=rng.mostly(rng.choice(NAMES), "n" * 101),
            country=rng.mostly(
                rng.choice(["Arland", "Borvia"]), "arland", "", share=0.3
            ),
            capacity_gwh=rng.mostly(
                rng.decimal("0.01 0.08 2 40"), 0, Decimal(-3), share=0.25
            ),
            opened_year=rng.mostly(rng.choice([2020, 2025, 2026]), 0),
        )
        for warehouse_id in [*SITE_IDS, "SILENT"]
    ]


def _generate_products(rng):
    return [
        product(
            product_id,
            product_name=rng.mostly(rng.choice(NAMES), "n" * 51),
            capacity_kwh=rng.mostly(
                rng.decimal("0.01 4 13.5 3900"), 0, Decimal(-5), share=0.25
            ),
            unit_weight_tons=rng.mostly(rng.decimal("0.114 2 35"), 0, Decimal("-0.5")),
            family_id=rng.mostly(rng.choice([1, 1, 2, 3]), 404),
            plan_share=rng.mostly(
                rng.decimal("0.0001 0.1510 0.5 1"), 0, Decimal("-0.2")
            ),
        )
        for product_id in [*PRODUCT_IDS, "UNBUILT"]
    ]


def _generate_deployments(rng):
    return [
        {
            "family_id": family_id,
            "quarter_name": quarter_name,
            "cal_year": year,
            "total_gwh": rng.mostly(
                rng.decimal("0.05 0.14 4.15 39 99999999.99"),
                0,
                Decimal("-1.25"),
                share=0.3,
            ),
        }
        for family_id in (1, 2, 3, -4)
        for year in (2024, 2025, 2026)
        for quarter_name in ("Q1", "Q2", "Q3", "Q4", "FY", "q1", "Q5", "Q1 2025")
        if rng.random() < 0.55
    ]


def _generate_supply_runs(rng):
    return [
        supply_run(
            run_id,
            *pair,
            weight=rng.mostly(rng.choice([1, 1, 3, 67]), 0, *INT_LIMITS, share=0.3),
            from_year=rng.choice([0, 2020, 2025, 2027]),
        )
        for run_id, pair in enumerate(rng.sample(PAIRS, 30), start=-3)
    ]


def _generate_day_weights(rng):
    return [
        {
            "family_id": family_id,
            "plan_date": date(2024, 6, 1) + timedelta(days=offset),
            **{
                f"{flow}_weight": rng.mostly(
                    rng.decimal("0.05 1 1 1.5"), 0, -1, Decimal("99.99")
                )
                for flow in ("shipped", "produced", "received")
            },
        }
        for family_id in (1, 2)
        for offset in range(600)
        if rng.random() < 0.8
    ]


def _generate_measures(rng, scale=1):
    return {
        "units_received": rng.mostly(rng.randrange(9) * scale, -1),
        "units_produced": rng.mostly(rng.randrange(5) * scale, -9),
        "units_shipped": rng.mostly(rng.randrange(6) * scale, -3, 0, 40 * scale),
        "closing_stock": rng.mostly(rng.randrange(0, 70, 5) * abs(scale), -2),
        "reorder_flag": rng.mostly(rng.random() < 0.4 * scale),
        "capacity_utilization_pct": rng.mostly(
            rng.decimal("0 0.01 10.05 100 -3.33 9999.99")
        ),
    }


def _generate_reports(rng):
    pairs = rng.choices(PAIRS, k=45)
    series = [(pair, rng.day(), rng.choice([1, 2, 40, 130])) for pair in pairs]
    series += [((w, "P1"), date(2025, 12, 10), 112) for w in SITE_IDS[:8]]
    series += [(("W1", p), rng.day(), 100) for p in PRODUCT_IDS * 2]
    rows = []
    for (warehouse_id, product_id), start_date, num_days in series:
        scale = rng.choice([1, 1, 1, 50, 0, -1])
        null_measures = (
            dict.fromkeys(_generate_measures(rng)) if rng.random() < 0.1 else {}
        )
        for stock_date in (
            start_date + timedelta(days=offset) for offset in range(num_days)
        ):
            num_reports = (
                rng.choice([0, 1, 1, 1, 1, 1, 1, 3])
                if stock_date < date(2026, 4, 1)
                else 0
            )
            for _ in range(num_reports):
                row = report(
                    0, stock_date, warehouse_id=warehouse_id, product_id=product_id
                )
                label = rng.mostly(
                    row["quarter_label"], "Q3 2024", "q1 2025 ", "Q1 2025\n", ""
                )
                reported_at = row["reported_at"] + timedelta(
                    hours=rng.choice([-30, 0, 23, 24, 900])
                )
                measures = {**_generate_measures(rng, scale), **null_measures}
                rows.append(
                    {
                        **row,
                        **measures,
                        "quarter_label": label,
                        "reported_at": reported_at,
                    }
                )
    for row in rng.sample(rows, 12):
        boundary_value = rng.choice(INT_LIMITS)
        row[rng.choice(["units_produced", "units_shipped", "closing_stock"])] = (
            boundary_value
        )
    rng.shuffle(rows)
    return [
        {**row, "report_id": report_id} for report_id, row in enumerate(rows, start=-5)
    ]


def _generate_uploads(rng):
    lines = [
        "",
        "   ",
        "\t",
        ",",
        "," * 9,
        " date ,x",
        "Date",
        ";".join(VALID_LINE),
        "," * 5000,
    ]
    lines += [
        ",".join(VALID_LINE[:9]),
        ",".join(VALID_LINE) + ",",
        *[",".join(VALID_LINE)] * 2,
    ]
    for position in (0, 2, 4, 7, 8, 9):
        for field in EDGE_CASE_FIELDS:
            lines.append(
                ",".join([*VALID_LINE[:position], field, *VALID_LINE[position + 1 :]])
            )
    lines += [",".join(rng.choices(EDGE_CASE_FIELDS, k=10)) for _ in range(30)]
    return [
        {
            "line_id": line_no,
            "file_name": f"{line_no % 3}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_corrections(rng, reports):
    targets = rng.sample(reports, 60)
    targets += [
        {**row, "stock_date": rng.day(date(2023, 1, 1), 1500)} for row in targets[:20]
    ]
    rows = [
        {
            "correction_id": correction_id,
            **{
                key: target[key] for key in ("stock_date", "warehouse_id", "product_id")
            },
            "is_delete": rng.random() < 0.35,
            **_generate_measures(rng),
            "issued_at": utc_timestamp("2026-04-01")
            + timedelta(seconds=rng.randrange(3)),
        }
        for correction_id, target in enumerate(rng.choices(targets, k=200))
    ]
    return rng.with_copies(rows)


def _generate_movements(rng):
    movement_types = [
        "received",
        "produced",
        "produced",
        "shipped",
        " SHIPPED ",
        "Produced",
    ]
    rows = []
    for movement_id in rng.sample(range(5000), 1200):
        is_hot_key = rng.random() < 0.4
        moved_at = utc_timestamp(str(rng.day(date(2025, 9, 1), 150))) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 13 * 3600 * 10**6])
        )
        rows.append(
            {
                "movement_id": movement_id,
                "warehouse_id": (
                    "W1"
                    if is_hot_key
                    else rng.choice(SITE_IDS[:5] + UNKNOWN_SITE_IDS[:1])
                ),
                "product_id": (
                    "P1"
                    if is_hot_key
                    else rng.mostly(rng.choice(PRODUCT_IDS[:6]), "P404")
                ),
                "movement_type": rng.mostly(
                    rng.choice(movement_types), "scrapped", "\tshipped", ""
                ),
                "units": rng.mostly(rng.randrange(-8, 12), *INT_LIMITS, share=0.02),
                "order_id": rng.mostly(rng.randrange(-2, 150)),
                "moved_at": moved_at,
                "logged_at": moved_at + timedelta(days=rng.choice([-1, 0, 0, 14])),
                "note": rng.choice([None, "checked twice " * 50]),
            }
        )
    return rng.with_copies(rows)


def _generate_costs(rng):
    start_dates = [
        date(2025, 1, 1),
        date(2025, 6, 2),
        date(2025, 6, 30),
        date(2026, 1, 1),
    ]
    return [
        {
            "cost_id": cost_id,
            "product_id": rng.choice(PRODUCT_IDS[:6] + UNKNOWN_PRODUCT_IDS),
            "valid_from": rng.choice([*start_dates, date(2030, 1, 1)]),
            "usd_per_kwh": rng.mostly(
                rng.decimal("165.01 290 660.88"), 0, -1, share=0.3
            ),
        }
        for cost_id in range(50)
    ]


def _generate_holidays(rng):
    rows = [
        {
            "country": rng.choice(["Arland", "", "Nowhere"]),
            "holiday_date": rng.day(date(2025, 12, 1), 60),
            "holiday_name": rng.mostly(rng.choice(NAMES)),
        }
        for _ in range(50)
    ]
    return rng.with_copies(rows)


def _generate_orders(rng):
    rows = []
    for order_line_id in rng.sample(range(5000), 700):
        order_date = rng.day(date(2025, 7, 1), 200)
        ordered_at = utc_timestamp(str(order_date)) + timedelta(
            microseconds=rng.choice([-1, 0])
        )
        rows.append(
            {
                "order_line_id": order_line_id,
                "order_id": 7 if rng.random() < 0.3 else rng.randrange(-2, 160),
                "warehouse_id": rng.choice(["W1"] * 40 + SITE_IDS + UNKNOWN_SITE_IDS),
                "product_id": rng.mostly(
                    rng.choice(["P1", "P1", "P1", *PRODUCT_IDS[:6]]), "P404"
                ),
                "ordered_units": rng.mostly(
                    rng.randrange(-1, 7), *INT_LIMITS, share=0.02
                ),
                "promised_date": rng.mostly(
                    order_date + timedelta(days=rng.randrange(-5, 70))
                ),
                "ordered_at": ordered_at,
            }
        )
    return rng.with_copies(rows)
