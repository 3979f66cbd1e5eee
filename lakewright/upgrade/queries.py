"""Predefined upgrade planning queries over the ``workloads`` and ``notebooks`` datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.notebooks.inputs import load_notebooks
from lakewright.plans.workspace import new_temp_path
from lakewright.sources.files import store_json
from lakewright.upgrade import dependencies, readiness, waves
from lakewright.upgrade.lineage import extract_table_lineage
from lakewright.upgrade.review import scan_review_risks
from lakewright.upgrade.rules import get_active_rules
from lakewright.upgrade.runtimes import plan_upgrade_paths


def upgrade_active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that apply to each workload's upgrade.

    A rule applies if the upgrade crosses the Spark or Python release that introduced its change, or if the rule
    specifies no release.
    """
    return get_active_rules(load(spark, data_dir, "workloads"))


def upgrade_path_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each workload's version gap, with intermediate versions where the gap is too large.

    A shorter leg introduces fewer changes at once, which makes a failed run easier to diagnose.
    """
    return plan_upgrade_paths(load(spark, data_dir, "workloads"))


def upgrade_risk_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every line of code that may break when its workload is upgraded.

    Returns one row per line and active rule. Also writes the findings, with advice, and the list of unreadable files
    as JSON.
    """
    findings = readiness.report_upgrade_risks(
        *_load_notebooks_and_workloads(spark, data_dir),
        new_temp_path(spark, "upgrade-risks")
    )
    return findings.drop("workload_id", "file_path", "advice")


def upgrade_documented_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines and bundle settings that need manual review before an upgrade.

    Covers decimal arithmetic, out-of-range indexes, string-to-boolean comparisons, legacy calendars, default time
    zones, removed settings and retired instance types. The findings are written as JSON with advice.
    """
    return store_json(
        scan_review_risks(*_load_notebooks_and_workloads(spark, data_dir)),
        new_temp_path(spark, "risks-to-review"),
    )


def upgrade_scan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files that the risk scan cannot read, with the reason for each."""
    return readiness.find_scan_errors(load_notebooks(spark, data_dir))


def upgrade_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workload's finding counts by category, verdict and temporary bridge settings.

    The verdict is 'ready', 'ready_with_changes' or 'blocked', or 'unknown' if a runtime label has no version.
    """
    reports = readiness.report_readiness(
        *_load_notebooks_and_workloads(spark, data_dir),
        new_temp_path(spark, "readiness")
    )
    return reports.select(
        "workload_id",
        "findings",
        *readiness.CATEGORY_COUNT_COLUMNS,
        "verdict",
        "bridge_settings"
    )


def upgrade_rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, notebooks and workloads affected by each upgrade rule, as an effort estimate."""
    return readiness.aggregate_findings_by_rule(
        readiness.scan_upgrade_risks(*_load_notebooks_and_workloads(spark, data_dir))
    )


def upgrade_leg_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the findings that need a fix or bridge setting before each leg of a workload's staged upgrade."""
    return readiness.aggregate_findings_by_leg(
        *_load_notebooks_and_workloads(spark, data_dir)
    )


def reader_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readers that may be unable to read a table after its writer is upgraded.

    Returns one row per writer, table and other workload that reads it on a runtime older than the writer's target.
    """
    return dependencies.find_impacted_readers(load(spark, data_dir, "workloads"))


def upgrade_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign workloads to upgrade waves, with readers before writers.

    Wave 0 has no dependencies. Workloads that are in a dependency cycle, or that depend on one, get no wave.
    """
    return waves.assign_upgrade_waves(load(spark, data_dir, "workloads"))


def upgrade_cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of workloads that must coordinate their cutover.

    A group contains all workloads connected directly or transitively through written tables. Its ID is the lowest
    workload ID in the group.
    """
    return dependencies.assign_cutover_groups(load(spark, data_dir, "workloads"))


def _load_notebooks_and_workloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_notebooks(spark, data_dir), load(spark, data_dir, "workloads")


def workload_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that each workload's code reads and writes, and whether the workload declares them.

    An undeclared table is a dependency that upgrade waves and cutover groups do not account for.
    """
    return extract_table_lineage(
        load_notebooks(spark, data_dir), load(spark, data_dir, "workloads")
    )
