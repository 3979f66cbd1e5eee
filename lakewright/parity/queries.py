"""Predefined queries that compare the old and new ``output_rows`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.datasets import load
from lakewright.operators.reconcile import (
    column_drift,
    missing_rows,
    profile_table,
    symmetric_diff,
)
from lakewright.parity import baselines
from lakewright.parity.inputs import load_profiles, load_sides
from lakewright.parity.runs import run_parity
from lakewright.plans.workspace import new_temp_path
from lakewright.sources.files import store_json


def ab_parity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each output table has identical rows in both runs.

    The comparison is null-safe, ignores row order and counts duplicates. A changed row adds 2 to ``differing_rows``.
    """
    return run_parity(*load_sides(spark, data_dir))


def ab_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the old run that are missing from the new run.

    A row is returned once for each extra occurrence in the old run.
    """
    return missing_rows(*load_sides(spark, data_dir), ["table_name"])


def ab_symmetric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the two runs, in both directions.

    ``side`` identifies the run with the extra row, so a changed row appears once in each version.
    """
    return symmetric_diff(*load_sides(spark, data_dir), ["table_name"])


def ab_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each output table account for the differences between the runs."""
    return column_drift(*load_sides(spark, data_dir), ["table_name"])


def baseline_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the baseline of each old output table: row count, null rates and checksum.

    Capture it while the old system is still running; later comparisons use it in place of the old rows.
    """
    old_rows, _ = load_sides(spark, data_dir)
    baseline = baselines.store_baseline(
        profile_table(old_rows, ["table_name"]), new_temp_path(spark, "baseline")
    )
    null_rates = (
        F.col("null_rates")[c].alias(f"{c}_null_rate")
        for c in old_rows.drop("table_name").columns
    )
    return baseline.select("table_name", "row_count", *null_rates, "checksum")


def baseline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every baseline check for the declared outputs, with expected and actual values.

    This is the check-level detail for ``baseline_parity``. Outputs without a baseline produce no rows.
    """
    outputs = baselines.declared_outputs(
        load(spark, data_dir, "notebooks"), load(spark, data_dir, "workloads")
    )
    return baselines.explode_checks(
        baselines.compare_to_baseline(outputs, *load_profiles(spark, data_dir))
    )


def baseline_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each notebook's outputs still match the baseline captured on the old system.

    An output without a baseline is not evaluated and does not count as a failure. An output with no new rows fails.
    """
    temp_dir = new_temp_path(spark, "parity")
    old_profiles, new_profiles = load_profiles(spark, data_dir)
    baseline = baselines.store_baseline(old_profiles, f"{temp_dir}/baseline")
    notebooks = load(spark, data_dir, "notebooks")
    workloads = load(spark, data_dir, "workloads")
    reports = baselines.parity_reports(notebooks, workloads, baseline, new_profiles)
    return store_json(reports, f"{temp_dir}/reports").drop("file_path", "tables")
