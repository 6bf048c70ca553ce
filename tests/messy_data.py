"""Generate a small synthetic portfolio dominated by edge cases and dirty data.

Values are sampled from short lists so that ties, duplicates, rounding midpoints and nulls are
common. Only two invariants hold: the four lookup tables have unique keys, and rows that share a
financial, bill, invoice or review id are exact duplicates.
"""

import random
from pathlib import Path

from brickledger.sources.comparables import FIELDS
from brickledger.sources.schemas import DATE, FRACTION, INT, MONEY, SOURCE_SPECS
from tests.support import write_tables

HEADER = ",".join(FIELDS)

ROW_COUNTS = {
    "base_properties": 16,
    "property_managers": 14,
    "tenants": 30,
    "vendor_master": 6,
    "monthly_financials": 220,
    "accounts_receivable": 1500,
    "vendor_invoices": 900,
    "work_orders": 220,
    "compliance_reviews": 160,
    "leasing_opportunities": 80,
    "monthly_control_totals": 12,
}
LOOKUP_TABLES = ("base_properties", "property_managers", "tenants", "vendor_master")

TEXT_VALUES = [
    "plain",
    "Plain",
    " pad ",
    "NA",
    "",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "back\\",
]
TEXT_VALUES += ["Île", "😀", "ｚ"]
LONG_TEXT_VALUES = ["w" * 42, "w" * 43, "😀" * 45]
FLAG_VALUES = ["True", "TRUE", "1", "yes", "y", "1.0", " true", *["False"] * 14]
MONTHS = [
    "2024-12-01",
    "2025-01-01",
    "2025-02-01",
    "2025-02-15",
    "2025-03-01",
    "2025-11-01",
]
DAYS = [
    *(
        f"2025-{month}-{day}"
        for month in ("01", "02", "11")
        for day in ("01", "08", "09", "28")
    ),
    *(
        "2024-12-31",
        "2025-01-31",
        "2025-12-31",
        "2026-01-01",
        "2026-02-28",
        "2026-12-31",
    ),
    *(
        "2025-02-30",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "2026-13-01",
        "31/07/2025",
        "",
    ),
]
VALUES_BY_TYPE = {
    DATE: MONTHS,
    INT: [0, 1, 2, 3, 7, -3, 99, 2023],
    MONEY: [
        "0",
        "0.01",
        "0.02",
        "0.03",
        "-0.40",
        "2.50",
        "900",
        "10000",
        "-1500",
        "1250000.50",
    ],
    FRACTION: ["0", "1", "0.5", "0.91505", "0.9155", "-0.00005", "1.000001", "35"],
}
VALUES_BY_COLUMN = {
    "aging_bucket": [
        "Current",
        "Current",
        "Current",
        "1-30",
        "31-60",
        "61-90",
        "90+",
        "current",
    ],
    "collection_priority": ["Low", "Low", "Low", "Medium", "High", "Critical", "High "],
    "priority": [
        *["Low"] * 8,
        "Medium",
        "High",
        "High",
        "High",
        "Critical",
        "critical",
    ],
    "severity": ["Low", "Medium", "High", "high"],
    "status": [
        "Open",
        "In Progress",
        "In Review",
        "Closed",
        "Closed",
        "Resolved",
        "resolved",
    ],
    "approval_status": [*["Approved"] * 8, "Pending", "Rejected", "pending"],
    "stage": ["Lead", "Closed Won", "Closed Lost"],
    "property_manager_name": [*"ABCDEFGHIJKL", "a", "A ", "Île", "😀", "ｚ"],
    "vendor_name": ["Acme", "acme", "w" * 43],
    "invoice_number": [
        "NA",
        "-",
        *(f"{p}{n}" for n in range(400) for p in ("AB-", "ab ")),
    ],
    "neighborhood": ["QUAY", "HILL, LOWER"],
    "building_classification": ["C1", "C1", "L1"],
    "source_report_year": [2023, 2023, 2023, 23],
    "gross_sqft": [200, 400, 1000, 0],
}


def _ids(column: str) -> list[str] | None:
    for table in LOOKUP_TABLES:
        if SOURCE_SPECS[table].key == column:
            return [f"{column[0]}{number}" for number in range(ROW_COUNTS[table])]
    return None


def _get_candidate_values(table: str, column: str, data_type) -> list:
    if ids := _ids(column):
        return [*ids, *ids[:2] * 4, "unknown", ids[0].upper(), f"{ids[0]} "]
    if column.endswith("_flag"):
        return FLAG_VALUES
    strings = (
        DAYS
        if column in SOURCE_SPECS[table].date_columns
        else TEXT_VALUES + LONG_TEXT_VALUES
    )
    return VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE.get(data_type, strings)


def _generate_table_rows(name: str, rng: random.Random) -> list[dict]:
    spec = SOURCE_SPECS[name]
    choices = {
        f.name: _get_candidate_values(name, f.name, f.dataType) for f in spec.schema
    }
    rows = [
        {
            column: None if rng.random() < 0.08 else rng.choice(c)
            for column, c in choices.items()
        }
        for _ in range(ROW_COUNTS[name])
    ]
    if name in LOOKUP_TABLES:
        return [{**row, spec.key: key} for row, key in zip(rows, _ids(spec.key))]
    if name == "work_orders":
        rows = [{**row, spec.key: f"w{rng.randrange(150)}"} for row in rows]
    elif name not in ("leasing_opportunities", "monthly_control_totals"):
        rows = [{**row, spec.key: f"id{number}"} for number, row in enumerate(rows)]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_comparable_line(rng: random.Random) -> str:
    numbers = [
        "7",
        "1999.0",
        "1999.5",
        "-3",
        "NA",
        '"12,400"',
        " 5",
        "",
        '""',
        "1e3",
        "3000000000",
    ]
    cells = [
        rng.choice(["1-1", "1-2"]),
        rng.choice(
            ['6" MAIN', '"A, ""B"""', "back\\", "", '"open', '"shut"x', *["ROW"] * 8]
        ),
        rng.choice(["QUAY", '"QUAY"', '"HILL, LOWER"', ""]),
        rng.choice(["C1", "L1"]),
        *rng.choices(numbers, k=2),
        rng.choice(["200", "400", "1000.0", "0"]),
        rng.choice(["1", "2.5", "900", "10000", "10001", "-1500", "NA"]),
        *rng.choices(numbers, k=3),
        rng.choice(["2023", "2023", "2023.0", "23", "x", ""]),
    ]
    line = ",".join(cells)
    truncated = ",".join(cells[:5])
    return rng.choice(
        [*[line] * 12, line + "\r", line + "\r\r", line + ",", truncated, "", "\r"]
    )


def _generate_comparable_lines(rng: random.Random) -> list[dict]:
    headers = {
        "plain.csv": HEADER,
        "marked.csv": "\ufeff" + HEADER + "\r",
        "quoted.csv": ",".join(f'"{name}"' for name in FIELDS),
        "lower.csv": HEADER.lower(),
        "blank name.csv": HEADER.replace("Address", ""),
        "short.csv": "a,b,c,d,e",
        "unclosed.csv": '"' + HEADER,
        "empty.csv": "\ufeff\r",
        "headless.csv": None,
    }
    rows = []
    for file_name, header in headers.items():
        lines = [_generate_comparable_line(rng) for _ in range(70)]
        for line_no, text in enumerate([header, *lines, *lines[:8]], 1):
            if text is not None:
                rows.append(
                    {"file_name": file_name, "line_no": line_no, "line_text": text}
                )
    rng.shuffle(rows)
    return rows


def write_messy_portfolio(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {name: _generate_table_rows(name, rng) for name in SOURCE_SPECS}
    return write_tables(
        folder, **tables, comparable_rental_lines=_generate_comparable_lines(rng)
    )
