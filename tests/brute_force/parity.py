"""Reference implementations of the baseline checks and migration scorecards."""

import hashlib
import json
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from tests.brute_force.notebooks import (
    change_coverage,
    execution_coverage,
    divide_half_up,
)

DATA_COLUMNS = ("rider_id", "route_id", "tap_ts", "fare_amount")


def to_json_value(value):
    if isinstance(value, datetime):
        value = value.isoformat(timespec="milliseconds")
    return (
        json.dumps(value, ensure_ascii=False) if isinstance(value, str) else str(value)
    )


def measures(output_rows):
    """Compute the row count, null rates and checksum for each ``(table_name, side)``."""
    tables = defaultdict(list)
    for row in output_rows:
        tables[row["table_name"], row["side"]].append(row)

    def compute_metrics(rows):
        serialized_rows = (
            ",".join(
                f'"{c}":{to_json_value(row[c])}'
                for c in DATA_COLUMNS
                if row[c] is not None
            )
            for row in rows
        )
        crc_sum = sum(zlib.crc32(f"{{{text}}}".encode()) for text in serialized_rows)
        null_rates = {
            f"null_rate:{c}": sum(row[c] is None for row in rows) / len(rows)
            for c in DATA_COLUMNS
        }
        return {
            "row_count": len(rows),
            **null_rates,
            "checksum": hashlib.md5(str(crc_sum).encode()).hexdigest(),
        }

    return {key: compute_metrics(rows) for key, rows in tables.items()}


def baseline_capture(metrics):
    return [
        (table, *values.values())
        for (table, side), values in metrics.items()
        if side == "old"
    ]


def baseline_checks(notebook, metrics):
    for index, output in enumerate(notebook["outputs"] or []):
        table = output and output["table_name"]
        new_metrics = metrics.get((table, "new"), {"row_count": 0})
        for check, expected in metrics.get((table, "old"), {}).items():
            check_key = (notebook["notebook_id"], index, check, table)
            actual = new_metrics.get(check)
            if check != "checksum":
                tolerance_field = check.split(":")[0] + "_tol"
                tolerance = next(
                    t
                    for t in (
                        output[tolerance_field],
                        notebook["workload"].get(tolerance_field),
                        0,
                    )
                    if t is not None
                )
                actual = None if actual is None else float(actual)
                yield *check_key, float(expected), actual, actual is not None and abs(
                    actual - expected
                ) <= tolerance
            elif output["with_checksum"]:
                yield *check_key, None, None, actual == expected


def baseline_parity(notebook, metrics):
    checks = list(baseline_checks(notebook, metrics))
    checked = {row[1] for row in checks}
    failed = {row[1] for row in checks if not row[-1]}
    verdict = "fail" if failed else "pass" if checked else "not_evaluated"
    skipped = len(notebook["outputs"] or []) - len(checked)
    yield notebook["notebook_id"], len(checked - failed), len(failed), skipped, verdict


def migration_scorecards(notebook, metrics):
    change_ratio = next(
        (row[-1] for row in change_coverage(notebook) if row[1] == "overall"), None
    )
    _, run_succeeded, _, _, execution_ratio = next(
        execution_coverage(notebook), (None, False, None, None, None)
    )
    [(*_, parity)] = baseline_parity(notebook, metrics)
    if (change_ratio, execution_ratio, notebook["outputs"]) != (None, None, None):
        flags = (
            parity != "not_evaluated",
            change_ratio == 1,
            run_succeeded and change_ratio == 1 and parity != "fail",
        )
        yield notebook[
            "notebook_id"
        ], change_ratio, execution_ratio, run_succeeded, parity, *flags


def migration_batch_summary(scorecards):
    def mean(column_index):
        values = [
            Decimal(str(row[column_index]))
            for row in scorecards
            if row[column_index] is not None
        ]
        return divide_half_up(sum(values), len(values), 4) if values else None

    passing = sum(row[-1] for row in scorecards)
    return (
        1.0,
        len(scorecards),
        passing,
        divide_half_up(100 * passing, len(scorecards), 1) if scorecards else 0.0,
        mean(1),
        mean(2),
    )
