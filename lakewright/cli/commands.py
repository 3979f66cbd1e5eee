"""CLI commands. Each returns a DataFrame to display; validation commands return None or raise ``CheckFailed``."""

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.catalogs import queries as catalog_queries
from lakewright.catalogs.inventory import export_inventory
from lakewright.datasets import SCHEMAS, load
from lakewright.evaluation import queries as evaluation_queries
from lakewright.evaluation import regression
from lakewright.evaluation.datasets import read_dataset, validate_dataset
from lakewright.evaluation.generation import TASK_SCHEMA
from lakewright.evaluation.grading import evaluate_prompts
from lakewright.evaluation.imports import import_test_sets
from lakewright.flights import loads, quality
from lakewright.flights import queries as flight_queries
from lakewright.migration import queries as migration_queries
from lakewright.migration.coverage import (
    change_coverage,
    execution_coverage,
    read_run_outcomes,
)
from lakewright.migration.migrate import migrate_notebooks
from lakewright.migration.rollup import roll_up_reports
from lakewright.migration.scorecards import summarize_batch
from lakewright.notebooks import jobs
from lakewright.notebooks import queries as notebook_queries
from lakewright.notebooks.changes import build_change_log
from lakewright.notebooks.corpus import read_source_pairs, read_sources
from lakewright.notebooks.inputs import load_notebooks
from lakewright.notebooks.mapping import read_mapping
from lakewright.operators.expectations import enforce_report, expect_or_fail
from lakewright.operators.inference import Endpoint, Retries
from lakewright.operators.reconcile import table_parity
from lakewright.parity import baselines
from lakewright.parity import queries as parity_queries
from lakewright.parity.inputs import load_sides
from lakewright.parity.profiling import profile_catalog_tables
from lakewright.plans.workspace import materialize
from lakewright.policy import queries as policy_queries
from lakewright.policy.bundles import enforce_policy, read_bundles
from lakewright.ridership import exports
from lakewright.ridership import queries as ridership_queries
from lakewright.sources.files import store_json, store_parquet
from lakewright.sources.landing import (
    IN_PROGRESS_FILE_PATTERNS,
    scan_csv_with_header,
    scan_landing_files,
)
from lakewright.sources.tables import change_layout, resolve_layout
from lakewright.spend import queries as spend_queries
from lakewright.spend.alerts import AlertRule, queue_alerts
from lakewright.spend.daily import stream_daily_spend
from lakewright.streaming.sources import Intake
from lakewright.taps import queries as tap_queries
from lakewright.upgrade import cutover, libraries
from lakewright.upgrade import queries as upgrade_queries
from lakewright.upgrade.readiness import report_readiness, report_upgrade_risks
from lakewright.upgrade.review import scan_review_risks

QUERY_MODULES = (
    flight_queries,
    ridership_queries,
    tap_queries,
    spend_queries,
    notebook_queries,
    upgrade_queries,
    migration_queries,
    parity_queries,
    catalog_queries,
    policy_queries,
    evaluation_queries,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Run a built-in query on a data directory, and write the result as Parquet if a target is given."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; see the command 'list'")
    result = queries[name](spark, data_dir)
    return result if target is None else store_parquet(result, target)


def lay_out_table(
    spark: SparkSession,
    database: str,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    buckets: int = 0,
    bucket_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    fmt: str | None = None,
) -> DataFrame:
    """Rewrite a table with exactly the given partitioning and bucketing, which later loads preserve."""
    current_layout = resolve_layout(spark, database, table, fmt)
    layout = replace(
        current_layout,
        partition_by=partition_by,
        buckets=buckets,
        bucket_by=bucket_by,
        sort_by=sort_by,
    )
    return change_layout(spark, database, table, layout)


def load_flights(
    spark: SparkSession,
    source: str,
    database: str,
    *,
    mode: Literal["append", "reload", "summary"] = "summary",
) -> DataFrame:
    """Load flight CSV files: append to the raw table, overwrite it, or overwrite both it and the summary table."""
    loader = {
        "append": loads.append_flights,
        "reload": loads.reload_flights,
        "summary": loads.rebuild_summary,
    }[mode]
    return loader(spark, source, database)


def stream_flights(
    spark: SparkSession,
    source: str,
    database: str,
    *,
    checkpoints: str,
    unfinished: Sequence[str] = IN_PROGRESS_FILE_PATTERNS,
    settle_seconds: float = 0,
) -> DataFrame:
    """Incrementally ingest new flight files into the raw and summary tables.

    A file is deferred while its name matches an --unfinished regex or it was modified within the last --settle-seconds.
    """
    return loads.update_summary_incrementally(
        spark, source, database, checkpoints, Intake(unfinished, settle_seconds)
    )


def check_flight_stream(
    spark: SparkSession, source: str, *, checkpoints: str, target: str | None = None
) -> None:
    """Check that no flight file has changed since ingestion. Each file's status is written to the target."""
    audit = loads.audit_stream(spark, source, checkpoints)
    enforce_report(
        audit,
        "file",
        "Changed after they were loaded",
        F.col("status") != "changed",
        target,
    )


def check_flights(spark: SparkSession, source: str, database: str) -> None:
    """Check that the raw and summary flight tables meet all data quality expectations."""
    quality.enforce_quality(spark, source, database)


def validate_flight_load(spark: SparkSession, source: str, test_database: str) -> None:
    """Check that a fresh load into a test database matches a second read of the source files."""
    quality.assert_load_valid(spark, source, test_database)


def publish_ridership(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Overwrite the ridership table from a Parquet export."""
    return exports.publish_ridership(spark, source, database)


def alert_spend(
    spark: SparkSession,
    usage: str,
    database: str,
    *,
    as_of: datetime,
    days: int = AlertRule.days,
    threshold: Decimal = AlertRule.threshold,
) -> DataFrame:
    """Queue an alert for each user whose spend in a workspace exceeds the threshold."""
    records = scan_landing_files(spark, usage, SCHEMAS["usage_records"], "parquet")
    return queue_alerts(records, database, as_of, AlertRule(days, threshold)).drop(
        "body"
    )


def stream_spend(
    spark: SparkSession,
    source: str,
    database: str,
    *,
    checkpoints: str,
    unfinished: Sequence[str] = IN_PROGRESS_FILE_PATTERNS,
    settle_seconds: float = 0,
) -> DataFrame:
    """Take the billing files that are new since the last run into the daily spend table; see also stream-flights."""
    return stream_daily_spend(
        spark, source, database, checkpoints, intake=Intake(unfinished, settle_seconds)
    )


def scan_upgrade(
    spark: SparkSession,
    roots: Sequence[str],
    *,
    source_runtime: str,
    target_runtime: str,
    target: str,
    releases: str | None = None,
    review: bool = False,
) -> DataFrame:
    """Scan source directories for breaking changes between two runtimes, and write findings and a readiness report.

    With --releases (see scan-libraries), pinned libraries are also checked. With --review, data-dependent risks are
    also reported.
    """
    notebooks, pins = read_sources(spark, roots), None
    workload = {
        "workload_id": 0,
        "source_runtime": source_runtime,
        "target_runtime": target_runtime,
    }
    workloads = spark.createDataFrame([workload], SCHEMAS["workloads"])
    report_upgrade_risks(notebooks, workloads, target)
    if review:
        store_json(scan_review_risks(notebooks, workloads), f"{target}/review")
    if releases:
        pins = scan_libraries(
            spark,
            roots,
            releases=releases,
            target_runtime=target_runtime,
            target=f"{target}/pins",
        )
    report = report_readiness(notebooks, workloads, f"{target}/readiness", pins=pins)
    return report.select(
        "source_version",
        "target_version",
        "findings",
        "hard_blockers",
        "verdict",
        "bridge_settings",
    )


def scan_libraries(
    spark: SparkSession,
    roots: Sequence[str],
    *,
    releases: str,
    target_runtime: str,
    target: str,
) -> DataFrame:
    """Check pinned versions in requirements files and notebooks against the releases the target runtime can install.

    The releases file is a CSV with a header and the columns library, release, min_python and max_python.
    """
    workloads = spark.createDataFrame(
        [(0, target_runtime)], "workload_id bigint, target_runtime string"
    )
    releases_df = scan_csv_with_header(spark, releases, libraries.RELEASE_SCHEMA)
    return libraries.report_library_blockers(
        libraries.read_requirement_texts(spark, roots), releases_df, workloads, target
    )


def assess_cutover(
    spark: SparkSession, data_dir: str, *, pins: str, releases: str, target: str
) -> DataFrame:
    """Assess each workload's cutover readiness from its code, libraries, downstream readers and output parity.

    The pins file is JSON Lines with workload_id and text (the contents of a requirements file). See scan-libraries
    for the releases format.
    """
    pins_df = libraries.parse_pins(
        scan_landing_files(spark, pins, "workload_id bigint, text string", "json")
    )
    releases_df = scan_csv_with_header(spark, releases, libraries.RELEASE_SCHEMA)
    code_inputs = load_notebooks(spark, data_dir), load(spark, data_dir, "workloads")
    report = cutover.report_cutover(
        cutover.assess_cutover(
            *code_inputs, pins_df, releases_df, *load_sides(spark, data_dir)
        ),
        target,
    )
    return report.select(
        "workload_id", "verdict", "lagging_readers", "parity", "may_cut_over"
    )


def scan_ansi(spark: SparkSession, roots: Sequence[str], *, target: str) -> DataFrame:
    """Report every location in the source directories whose behaviour changes under ANSI mode."""
    return jobs.report_ansi_sites(read_sources(spark, roots), target).drop(
        "notebook_id"
    )


def fix_ansi(
    spark: SparkSession,
    roots: Sequence[str],
    *,
    mode: Literal["cast", "flag"] = "cast",
    target: str | None = None,
) -> DataFrame:
    """Rewrite casts to return null on error, or disable ANSI mode. Dry run unless a target is given."""
    remediate = jobs.remediate_casts if mode == "cast" else jobs.remediate_with_flag
    return remediate(read_sources(spark, roots), target).drop("notebook_id", "new_text")


def retire_ansi_flag(
    spark: SparkSession, roots: Sequence[str], *, target: str | None = None
) -> DataFrame:
    """Remove the lines that disable ANSI mode where no manual fix is needed. Dry run unless a target is given."""
    return jobs.retire_flag(read_sources(spark, roots), target).drop(
        "notebook_id", "new_text"
    )


def draft_mapping(
    spark: SparkSession, roots: Sequence[str], *, target: str, catalog: str = "TODO"
) -> DataFrame:
    """Write a draft mapping of the legacy table names in source directories, to edit and pass to remap."""
    return jobs.write_mapping_draft(read_sources(spark, roots), target, catalog)


def remap(
    spark: SparkSession,
    roots: Sequence[str],
    *,
    mapping: str,
    default_database: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rewrite legacy table references using a CSV mapping of old to new names. Dry run unless a target is given."""
    report = jobs.remap_references(
        read_sources(spark, roots),
        read_mapping(spark, mapping, default_database),
        target,
    )
    return report.drop("notebook_id", "new_text")


def show_changes(
    spark: SparkSession,
    roots: Sequence[str],
    *,
    mapping: str,
    target: str,
    default_database: str | None = None,
) -> DataFrame:
    """Write a before/after diff of every line that the cast rewrite or table remapping would change."""
    changes = build_change_log(
        read_sources(spark, roots), read_mapping(spark, mapping, default_database)
    )
    return store_json(changes, target).drop("notebook_id")


def migrate(
    spark: SparkSession,
    roots: Sequence[str],
    *,
    mapping: str,
    target: str,
    default_database: str | None = None,
) -> DataFrame:
    """Remap table names, apply the appropriate ANSI fix, write the migrated sources and report remaining issues."""
    report = migrate_notebooks(
        read_sources(spark, roots),
        read_mapping(spark, mapping, default_database),
        target,
    )
    return report.drop("notebook_id", "new_text")


def measure_coverage(
    spark: SparkSession, original: str, migrated: str, *, reports: str
) -> DataFrame:
    """Compare original and migrated sources, and write the coverage of required edits to the reports directory."""
    coverage_df = store_json(
        change_coverage(read_source_pairs(spark, original, migrated)),
        f"{reports}/change",
    )
    return coverage_df.select("file_path", "overall.*")


def record_runs(
    spark: SparkSession, original: str, migrated: str, *, outcomes: str, reports: str
) -> DataFrame:
    """Write the execution coverage of each migrated notebook's trial run to the reports directory.

    The outcomes file is JSON Lines with file_path, result_state, error_text and first_failing_cell.
    """
    runs = read_run_outcomes(spark, outcomes)
    notebooks = read_source_pairs(spark, original, migrated).join(
        runs, "file_path", "left"
    )
    return store_json(execution_coverage(notebooks), f"{reports}/runs").drop(
        "notebook_id"
    )


def record_parity(
    spark: SparkSession,
    original: str,
    *,
    outputs: str,
    baseline: str,
    reports: str,
    database: str | None = None,
    row_count_tol: int = 0,
    null_rate_tol: float = 0.0,
    skip_checksums: bool = False,
    progress: str | None = None,
) -> DataFrame:
    """Compare each notebook's output tables with their baseline, and write the results to the reports directory.

    The outputs file is JSON Lines with file_path (relative to the original directory) and tables (a list of catalog
    table names). Pass the progress directory of an interrupted run to skip the tables it already profiled.
    """
    declared_outputs = scan_landing_files(
        spark, outputs, baselines.OUTPUT_LIST_SCHEMA, "json"
    )
    notebooks = declared_outputs.join(
        read_sources(spark, [original]).select("notebook_id", "file_path"),
        "file_path",
        "left",
    )
    validated_df = expect_or_fail(
        materialize(notebooks),
        {"every_listed_notebook_exists": F.isnotnull("notebook_id")},
    )
    parity_args = database, row_count_tol, null_rate_tol, not skip_checksums, progress
    parity = baselines.catalog_parity_reports(
        validated_df, baselines.read_baseline(spark, baseline), *parity_args
    )
    return store_json(parity, f"{reports}/parity").drop("notebook_id", "tables")


def score(
    spark: SparkSession, reports: str, *, gate: float = 1.0, target: str | None = None
) -> DataFrame:
    """Aggregate a directory of change, run and parity reports into scorecards and a summary."""
    return summarize_batch(spark, reports, gate, target)


def score_documents(
    spark: SparkSession, folder: str, *, target: str, gate: float = 1.0
) -> DataFrame:
    """Score a directory of reports named NAME.change.json, NAME.run.json and NAME.parity.json."""
    return roll_up_reports(spark, folder, target, gate).orderBy("passed", "name")


def capture_baseline(
    spark: SparkSession,
    tables: Sequence[str],
    *,
    target: str,
    database: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Save the row count, null rates and checksum of catalog tables, optionally qualified by a database."""
    return baselines.store_baseline(
        profile_catalog_tables(spark, tables, database, progress), target
    )


def check_baseline(
    spark: SparkSession,
    tables: Sequence[str],
    *,
    baseline: str,
    row_count_tol: int = 0,
    null_rate_tol: float = 0.0,
    skip_checksums: bool = False,
    target: str | None = None,
) -> None:
    """Check that catalog tables have a baseline and still match it. All check results are written to the target."""
    expected = baselines.read_baseline(spark, baseline)
    actual = profile_catalog_tables(spark, tables)
    baselines.enforce_baseline(
        expected, actual, row_count_tol, null_rate_tol, not skip_checksums, target
    )


def compare_tables(spark: SparkSession, old: str, new: str) -> None:
    """Check that two catalog tables have the same schema and the same rows."""
    enforce_report(
        table_parity(spark.table(old), spark.table(new)),
        "differing_rows",
        "Differing rows",
    )


def inventory(
    spark: SparkSession, *, target: str, catalog: str | None = None, schemas: str = "*"
) -> DataFrame:
    """Export the format, locations and read status of a catalog's tables as input for the audits."""
    inventory_df = export_inventory(spark, target, catalog, schemas)
    return inventory_df.select(
        "schema_name", "table_name", "provider", "describe_error", "read_error"
    )


def check_bundles(
    spark: SparkSession,
    bundles: Sequence[str],
    *,
    prefix: str,
    target: str | None = None,
) -> None:
    """Check that every job name in the deployment bundle JSON files starts with the prefix.

    The results for all bundles are written to the target.
    """
    enforce_policy(read_bundles(spark, bundles), prefix, target)


def evaluate(
    spark: SparkSession,
    tasks: str,
    *,
    model: str,
    target: str,
    concurrency: int = 3,
    ideas: int = 3,
    mandatory: Sequence[str] = (),
    progress: str | None = None,
    label: str = "",
    attempts: int = Retries.attempts,
) -> DataFrame:
    """Generate, run and grade test cases for a JSON Lines file of tasks, using a model given as module:function.

    Rerunning with the same progress directory, model and label retries only the failed calls.
    """
    tasks_df = scan_landing_files(spark, tasks, TASK_SCHEMA, "json")
    endpoint = _resolve_endpoint(model, label, attempts)
    return evaluate_prompts(
        tasks_df, endpoint, target, concurrency, ideas, mandatory, progress
    )


def import_cases(spark: SparkSession, source: str, *, target: str) -> DataFrame:
    """Import hand-edited JSON arrays of test cases into a dataset, quarantining cases with type errors."""
    return import_test_sets(spark, source, target).groupBy("status").count()


def validate_cases(
    spark: SparkSession, dataset: str, *, tasks: str, target: str, arrays: bool = False
) -> DataFrame:
    """Split a test set into valid and rejected cases, based on the inputs declared in a JSON Lines file of tasks."""
    tasks_df = scan_landing_files(spark, tasks, TASK_SCHEMA, "json")
    validated_df = validate_dataset(
        read_dataset(spark, dataset, arrays), tasks_df, target
    )
    return validated_df.filter("NOT valid").select("case_id", "task_id", "reasons")


def compare_prompts(
    spark: SparkSession,
    dataset: str,
    *,
    revised: str,
    model: str,
    target: str,
    grader: str | None = None,
    concurrency: int = 3,
    mandatory: Sequence[str] = (),
    arrays: bool = False,
    progress: str | None = None,
    label: str = "",
    attempts: int = Retries.attempts,
) -> DataFrame:
    """Run a test set with its original prompt templates and a revised one, and report the differences per task."""
    models = (
        _resolve_endpoint(name, label, attempts) for name in (model, grader or model)
    )
    cases = read_dataset(spark, dataset, arrays)
    templates = (F.col("prompt_template"), F.lit(revised))
    return regression.compare_prompts(
        cases, *templates, *models, target, concurrency, mandatory, progress
    )


def _resolve_endpoint(name: str, label: str, attempts: int) -> Endpoint:
    return Endpoint(pkgutil.resolve_name(name), f"{name} {label}", Retries(attempts))


COMMANDS = (
    query,
    lay_out_table,
    load_flights,
    stream_flights,
    check_flight_stream,
    check_flights,
    validate_flight_load,
    publish_ridership,
    alert_spend,
    stream_spend,
    scan_upgrade,
    scan_libraries,
    assess_cutover,
    scan_ansi,
    fix_ansi,
    retire_ansi_flag,
    draft_mapping,
    remap,
    show_changes,
    migrate,
    measure_coverage,
    record_runs,
    record_parity,
    score,
    score_documents,
    capture_baseline,
    check_baseline,
    compare_tables,
    inventory,
    check_bundles,
    evaluate,
    import_cases,
    validate_cases,
    compare_prompts,
)
