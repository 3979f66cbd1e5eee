"""Named data quality rules. A condition that evaluates to null counts as a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakewright.functions.logic import all_of, is_true, make_struct
from lakewright.operators.profiles import aggregate_to_rows
from lakewright.plans.workspace import new_temp_path
from lakewright.sources.files import store_json

Rules = Mapping[str, Column]

MAX_LISTED_FAILURES = 20


class CheckFailed(Exception):
    """Raised when a check fails. ``failures`` lists the first failures; ``report`` is the full JSON report's path."""

    def __init__(self, message: str, failures: list, report: str | None = None):
        super().__init__(message)
        self.failures, self.report = failures, report


def expect_or_drop(
    df: DataFrame, rules: Rules, observation: Observation | str | None = None
) -> DataFrame:
    """Return the rows that satisfy every rule.

    Violation counts per rule are reported to ``observation`` without an extra pass. Use an ``Observation``
    for a batch query, or the name of the observed metrics for a streaming query.
    """
    if observation is not None:
        df = df.observe(
            observation,
            *(F.count_if(~is_true(rule)).alias(name) for name, rule in rules.items()),
        )
    return df.filter(all_of(rules.values()))


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one ``(rule_name, violations, passed)`` row per rule. For table-level rules, aggregate first."""
    counts = (
        make_struct(rule_name=name, violations=F.count_if(~is_true(rule)))
        for name, rule in rules.items()
    )
    return aggregate_to_rows(df, counts).withColumn("passed", F.col("violations") == 0)


def expect_or_fail(df: DataFrame, rules: Rules) -> DataFrame:
    """Return ``df`` if all rows satisfy every rule; otherwise raise :class:`CheckFailed` listing the violated rules."""
    enforce_report(count_violations(df, rules), "rule_name", "Violated expectations")
    return df


def enforce_report(
    report: DataFrame,
    name_col: str,
    error_prefix: str,
    passed: Column | None = None,
    path: str | None = None,
) -> None:
    """Raise :class:`CheckFailed` unless every report row has ``passed``, listing the first failures by ``name_col``.

    The full report is written as JSON to the new directory ``path``, which defaults to one in the shared workspace.
    """
    path = path or new_temp_path(report.sparkSession, "report")
    stored = store_json(
        report.withColumn(
            "passed", is_true(F.col("passed") if passed is None else passed)
        ),
        path,
    )
    failed = stored.filter(~F.col("passed"))
    if failures := [
        row[0]
        for row in failed.select(name_col).orderBy(name_col).take(MAX_LISTED_FAILURES)
    ]:
        suffix = (
            f" and {num_omitted} more"
            if (num_omitted := failed.count() - len(failures))
            else ""
        )
        raise CheckFailed(
            f"{error_prefix}: {', '.join(map(str, failures))}{suffix}. The full report is in {path}",
            failures,
            path,
        )
