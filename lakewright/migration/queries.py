"""Predefined migration jobs that run on the tables in a data directory.

All output is written to a new path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.migration import coverage
from lakewright.migration.migrate import migrate_notebooks
from lakewright.migration.scorecards import (
    score_reports,
    summarize_batch,
    write_reports,
)
from lakewright.notebooks.inputs import load_mappings, load_notebooks
from lakewright.parity.inputs import load_profiles
from lakewright.plans.workspace import new_temp_path
from lakewright.sources.files import store_json


def notebook_migration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap table references and apply ANSI fixes in every .py notebook, and report the remaining work.

    The rewritten sources are written out and evaluated like a manual migration. ``meets_gate`` is true when no
    required edits remain.
    """
    notebooks = load_notebooks(spark, data_dir)
    mapping = load_mappings(spark, data_dir)
    return migrate_notebooks(
        notebooks, mapping, new_temp_path(spark, "migration")
    ).drop("file_path")


def change_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required and resolved edits in each manually migrated notebook, by category.

    Returns three rows per notebook: 'ansi', 'metastore' and 'overall'. The written reports also list the unresolved
    sites.
    """
    reports = coverage.change_coverage(load_notebooks(spark, data_dir))
    return coverage.coverage_by_category(
        store_json(reports, new_temp_path(spark, "change-reports"))
    )


def residual_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites in manually migrated notebooks that still need a fix.

    These sites keep ``change_coverage`` below 1. Positions refer to the migrated text.
    """
    return coverage.residual_sites(load_notebooks(spark, data_dir))


def execution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each migrated notebook's executable cells that ran in its trial run.

    Cells after a failure are untested, so low coverage means there may be undetected errors.
    """
    reports = coverage.execution_coverage(load_notebooks(spark, data_dir))
    stored_reports = store_json(reports, new_temp_path(spark, "run-reports"))
    return stored_reports.select(
        "notebook_id", "succeeded", "executable_cells", "executed_cells", "coverage"
    )


def migration_scorecards(
    spark: SparkSession, data_dir: str, gate: float = 1.0
) -> DataFrame:
    """Build a pass/fail scorecard for each migrated notebook.

    A notebook passes if its trial run succeeded, its change coverage is at least ``gate`` and none of its outputs
    failed the parity check.
    """
    return score_reports(spark, _report_folder(spark, data_dir), gate).drop("file_path")


def migration_batch_summary(
    spark: SparkSession, data_dir: str, gate: float = 1.0
) -> DataFrame:
    """Compute the success rate and mean coverage metrics across all migrated notebooks.

    Returns a single row. Notebooks are weighted equally, regardless of size.
    """
    return summarize_batch(spark, _report_folder(spark, data_dir), gate)


def _report_folder(spark: SparkSession, data_dir: str) -> str:
    report_dir = new_temp_path(spark, "migration-reports")
    notebooks = load_notebooks(spark, data_dir)
    workloads = load(spark, data_dir, "workloads")
    write_reports(notebooks, workloads, *load_profiles(spark, data_dir), report_dir)
    return report_dir
