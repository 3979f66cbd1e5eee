"""Build a pass/fail scorecard for each migrated notebook from a directory of JSON reports.

Reports are read from the ``change``, ``runs`` and ``parity`` subdirectories. These may be written by separate jobs,
and some may be missing. Scoring adds the ``scorecards`` and ``summary`` subdirectories.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.arithmetic import rounded_ratio
from lakewright.functions.logic import is_true
from lakewright.migration.coverage import change_coverage, execution_coverage
from lakewright.parity.baselines import catalog_parity_reports, parity_reports
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.skew import merge_join
from lakewright.sources.files import scan_json, store_json, write_json
from lakewright.sources.landing import scan_landing_files
from lakewright.sources.paths import exists

# Read schema for each report type, limited to the fields used for scoring.
REPORT_SCHEMAS = {
    "change": "notebook_id bigint, file_path string, overall struct<coverage: double>",
    "runs": "notebook_id bigint, file_path string, succeeded boolean, coverage double",
    "parity": "notebook_id bigint, file_path string, parity string",
}
TABLE_VERDICT_SCHEMA = (
    "notebook_id bigint, tables array<struct<table_name: string, verdict: string>>"
)


def write_reports(
    notebooks: DataFrame,
    workloads: DataFrame,
    baseline: DataFrame,
    profiles: DataFrame,
    report_dir: str,
) -> None:
    """Write the change, run and parity reports. Only notebooks that declare their outputs get a parity report."""
    notebooks_with_outputs = notebooks.filter(F.isnotnull("outputs"))
    _write_reports(
        notebooks,
        lambda: parity_reports(notebooks_with_outputs, workloads, baseline, profiles),
        report_dir,
    )


def run_sign_off(
    notebooks: DataFrame,
    baseline: DataFrame,
    report_dir: str,
    database: str | None = None,
    gate: float = 1.0,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Write all reports and scorecards for notebooks that list their output catalog tables in ``tables``.

    Returns the scorecards with a sorted, deduplicated ``failed_tables`` column. Pass the ``checkpoint_dir`` of an
    interrupted sign-off to resume without rereading the tables it already profiled.
    """
    spark = notebooks.sparkSession
    notebooks_with_tables = notebooks.filter(F.isnotnull("tables"))
    _write_reports(
        notebooks,
        lambda: catalog_parity_reports(
            notebooks_with_tables, baseline, database, progress=checkpoint_dir
        ),
        report_dir,
    )
    verdicts = scan_json(spark, f"{report_dir}/parity", TABLE_VERDICT_SCHEMA)
    scorecards = merge_join(
        score_reports(spark, report_dir, gate), verdicts, "notebook_id", "left"
    )
    failed_tables = F.coalesce(
        F.filter("tables", lambda table: table["verdict"] == "fail")["table_name"],
        F.array(),
    )
    return scorecards.withColumn(
        "failed_tables", F.sort_array(F.array_distinct(failed_tables))
    ).drop("tables")


def _write_reports(
    notebooks: DataFrame, parity: Callable[[], DataFrame], report_dir: str
) -> None:
    write_tasks = [
        lambda: write_json(change_coverage(notebooks), f"{report_dir}/change"),
        lambda: write_json(execution_coverage(notebooks), f"{report_dir}/runs"),
        lambda: write_json(parity(), f"{report_dir}/parity"),
    ]
    run_concurrently(notebooks.sparkSession, write_tasks)


def build_scorecards(
    change: DataFrame, runs: DataFrame, parity: DataFrame, gate: float = 1.0
) -> DataFrame:
    """Build one scorecard for each notebook that has at least one report.

    A notebook passes if its trial run succeeded, its change coverage is at least ``gate`` and its parity check did
    not fail. A missing change or run report therefore fails the notebook, while a missing parity report is only
    flagged. If there are multiple reports of the same type, the worst result is used.
    """
    all_reports = change.unionByName(runs, allowMissingColumns=True).unionByName(
        parity, allowMissingColumns=True
    )
    notebook_reports = all_reports.groupBy("notebook_id").agg(
        *(
            F.min(name).alias(name)
            for name in ("file_path", "overall", "succeeded", "coverage", "parity")
        )
    )
    metrics = notebook_reports.select(
        "notebook_id",
        "file_path",
        F.col("overall.coverage").alias("change_coverage"),
        F.col("coverage").alias("execution_coverage"),
        F.col("succeeded").alias("ran"),
        "parity",
    )
    return with_verdicts(metrics, gate)


def with_verdicts(metrics: DataFrame, gate: float) -> DataFrame:
    """Add pass/fail columns based on ``change_coverage``, ``ran`` and ``parity``.

    Each input column is null if the corresponding report is missing.
    """
    parity_verdict = F.coalesce("parity", F.lit("not_evaluated"))
    ran = is_true(F.col("ran"))
    change_ok = is_true(F.col("change_coverage") >= gate)
    return metrics.withColumns(
        {
            "ran": ran,
            "parity": parity_verdict,
            "parity_evaluated": parity_verdict != "not_evaluated",
            "change_ok": change_ok,
            "passed": ran & change_ok & (parity_verdict != "fail"),
        }
    )


def sort_failures_first(scorecards: DataFrame) -> DataFrame:
    """Sort scorecards with failures first, then by file path."""
    return scorecards.orderBy("passed", "file_path", "notebook_id")


def scorecard_summary(scorecards: DataFrame, gate: float = 1.0) -> DataFrame:
    """Aggregate scorecards into one row with the pass count, pass percentage and mean change and execution coverage."""

    def mean_coverage(column_name: str) -> Column:
        total_basis_points = F.sum(F.round(F.col(column_name) * 10_000).cast("bigint"))
        return (
            rounded_ratio(total_basis_points, F.count(column_name), 0) / 10_000
        ).alias(f"avg_{column_name}")

    return scorecards.agg(
        F.lit(float(gate)).alias("change_gate"),
        F.count("*").alias("total"),
        F.count_if("passed").alias("passing"),
        F.coalesce(
            rounded_ratio(F.count_if("passed") * 100, F.count("*"), 1), F.lit(0.0)
        ).alias("success_rate"),
        mean_coverage("change_coverage"),
        mean_coverage("execution_coverage"),
    )


def score_reports(
    spark: SparkSession,
    report_dir: str,
    gate: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the reports in ``report_dir``, write the scorecards with failures first, and return them.

    Scorecards are written to ``report_dir`` by default. To rescore the same reports, for example with a different
    gate, pass a new ``output_dir``.
    """
    reports = _read_reports(spark, report_dir)
    return store_json(
        sort_failures_first(build_scorecards(**reports, gate=gate)),
        f"{output_dir or report_dir}/scorecards",
    )


def summarize_batch(
    spark: SparkSession,
    report_dir: str,
    gate: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Run :func:`score_reports`, write the batch summary alongside the scorecards, and return the summary."""
    scorecards = score_reports(spark, report_dir, gate, output_dir)
    return store_json(
        scorecard_summary(scorecards, gate), f"{output_dir or report_dir}/summary"
    )


def _read_reports(spark: SparkSession, report_dir: str) -> dict[str, DataFrame]:
    available_types = [
        report_type
        for report_type in REPORT_SCHEMAS
        if exists(spark, f"{report_dir}/{report_type}")
    ]
    if not available_types:
        raise FileNotFoundError(f"There are no reports in {report_dir}")
    empty_reports = {
        report_type: spark.createDataFrame([], REPORT_SCHEMAS[report_type])
        for report_type in REPORT_SCHEMAS
        if report_type not in available_types
    }
    return empty_reports | {
        report_type: scan_landing_files(
            spark, f"{report_dir}/{report_type}", REPORT_SCHEMAS[report_type], "json"
        )
        for report_type in available_types
    }
