"""Generate input tables fuzzed with nulls, duplicates and extreme values. All injected values are synthetic.

Only required columns are guaranteed to stay non-null, and rows that share an ID are exact duplicates.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from lakewright.datasets import SCHEMAS
from tests.support import records, write_tables

REQUIRED_COLUMNS = {
    "flights": ["source_file"],
    "flight_lines": ["source_file", "line_no", "arrived_at", "csv_line"],
    "carriers": [],
    "ridership": [
        "station",
        "service_date",
        "service_year",
        "service_month",
        "day_of_week",
        "day_type",
    ],
    "raw_taps": ["tap_id"],
    "workloads": ["workload_id", "workload_name"],
    "notebooks": ["notebook_id", "file_path"],
    "output_rows": ["table_name", "side"],
    "catalog_tables": ["table_id", "catalog_name", "schema_name", "table_name"],
    "catalog_settings": ["setting_id", "catalog_name", "kind"],
    "usage_records": ["record_id", "workspace_id", "used_at", "loaded_at"],
    "eval_cases": ["case_id", "task_id", "task_description", "input_names"],
}
TABLES_WITH_DUPLICATES = (
    "flights",
    "carriers",
    "ridership",
    "raw_taps",
    "output_rows",
    "usage_records",
)
FILE_COLUMNS = ("source_file", "line_no", "arrived_at", "file_path")

EDGE_CASE_FIELDS = (
    "",
    " ",
    "NA",
    "na",
    " 7 ",
    "-0",
    "+.5",
    "5.",
    "1e400",
    "1E-2",
    "NaN",
    "٣",
    "9" * 25,
    "é🚆",
    "#",
    "\\",
)
EXTREME_VALUES = {
    str: (
        *EDGE_CASE_FIELDS,
        "a,b",
        '"',
        "a\nb",
        "{}",
        "[]",
        "null",
        "%s$1",
        "abfss://",
        "9" * 12 + ".1",
        "2025-02-29",
    ),
    int: (0, -1, 1, 2**31 - 1, -(2**31)),
    float: (0.0, -0.0, -1.5, 1e308),
    Decimal: (Decimal(0), Decimal("-0.04"), Decimal("1000.00"), Decimal("99999999.99")),
    date: (date(2016, 2, 29), date(2020, 3, 15), date(2025, 12, 31), date(2026, 1, 1)),
    datetime: (
        datetime(2026, 2, 22),
        datetime(2026, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ),
    list: ([], [None]),
}


def write_fuzzed_tables(sample_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write a fuzzed copy of every table in ``sample_dir`` to ``output_dir``."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        **{name: _fuzz_rows(rng, name, records(sample_dir, name)) for name in SCHEMAS},
    )


def _fuzz_rows(rng: random.Random, table: str, rows: list[dict]) -> list[dict]:
    first_column = next(iter(rows[0]))
    id_column = first_column if first_column.endswith("_id") else None
    if id_column:
        rows = list({row[id_column]: row for row in rows}.values())

    def fuzz_column(row: dict, column: str):
        if column in (*FILE_COLUMNS, id_column):
            return row[column]
        if column == "csv_line":
            fields = row[column].split(",")
            return ",".join(
                (
                    rng.choice(EDGE_CASE_FIELDS)
                    if rng.random() < 0.1 and '"' not in f
                    else f
                )
                for f in fields
            )
        value = (rng.choice(rows) if rng.random() < 0.15 else row)[column]
        return _fuzz_value(rng, value, nullable=column not in REQUIRED_COLUMNS[table])

    fuzzed_rows = [{column: fuzz_column(row, column) for column in row} for row in rows]
    return fuzzed_rows + (
        rng.choices(fuzzed_rows, k=len(rows) // 3)
        if table in TABLES_WITH_DUPLICATES
        else []
    )


def _fuzz_value(rng: random.Random, value, nullable: bool = True):
    random_draw = rng.random()
    if random_draw < 0.08 and nullable:
        return None
    if random_draw < 0.16:
        return rng.choice(EXTREME_VALUES.get(type(value), [value]))
    if isinstance(value, list):
        return [_fuzz_value(rng, item) for item in value]
    return (
        {name: _fuzz_value(rng, field) for name, field in value.items()}
        if isinstance(value, dict)
        else value
    )
