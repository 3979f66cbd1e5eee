"""Combine all upgrade checks to decide whether each workload can cut over to its target runtime.

A workload's code and pinned libraries determine its readiness verdict. Two more checks must pass: no downstream reader
of its tables may still be on an older runtime, and every table its notebooks write must match across both runtimes.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, make_struct
from lakewright.parity.runs import run_parity
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.skew import merge_join, skew_join
from lakewright.plans.workspace import materialize
from lakewright.sources.files import store_json, write_json
from lakewright.upgrade.dependencies import find_impacted_readers
from lakewright.upgrade.libraries import to_blocker_findings, check_pins
from lakewright.upgrade.readiness import summarize_readiness
from lakewright.upgrade.rules import RULES, Rule
from lakewright.upgrade.runtimes import RUNTIMES, Runtimes, plan_upgrade_paths

# Maximum entries per list in a workload's summary row, for readability. The detail sections are not truncated.
SHOWN = 100


class Assessment(NamedTuple):
    """A summary with one row per workload, plus supporting details keyed by ``workload_id``."""

    workloads: DataFrame
    library_findings: DataFrame
    lagging_readers: DataFrame
    tables: DataFrame


def assess_cutover(
    notebooks: DataFrame,
    workloads: DataFrame,
    pins: DataFrame,
    releases: DataFrame,
    old_output: DataFrame,
    new_output: DataFrame,
    rules: Sequence[Rule] = RULES,
    runtimes: Runtimes = RUNTIMES,
) -> Assessment:
    """Assess all workloads. ``old_output`` and ``new_output`` hold the rows each run wrote, keyed by ``table_name``.

    A workload's ``parity`` is 'fail' if any table differs, 'pass' if it has tables and all were compared, and
    'not_evaluated' otherwise. ``may_cut_over`` is true if it is ready (with or without changes), has no lagging
    readers and passes the parity check.
    """

    def check_code_and_libraries() -> tuple[DataFrame, DataFrame]:
        checked_pins = materialize(check_pins(pins, releases, workloads, runtimes))
        return materialize(
            summarize_readiness(notebooks, workloads, rules, runtimes, checked_pins)
        ), to_blocker_findings(checked_pins)

    checks = [
        check_code_and_libraries,
        lambda: materialize(
            find_impacted_readers(workloads)
            .selectExpr("writer_id AS workload_id", "reader_id")
            .distinct()
        ),
        lambda: materialize(
            check_output_parity(
                notebooks, workloads, run_parity(old_output, new_output)
            )
        ),
    ]
    (readiness, blockers), readers, tables = run_concurrently(
        workloads.sparkSession, checks
    )
    failed, untested = (
        tables.filter(F.col("outcome") == outcome) for outcome in ("failed", "untested")
    )
    summaries = [
        plan_upgrade_paths(workloads, runtimes).select(
            "workload_id", "needs_staging", "stops"
        ),
        _count_and_collect_first(
            blockers,
            F.struct(*blockers.drop("workload_id").columns),
            "blocked_pins",
            "library_findings",
        ),
        _count_and_collect_first(
            readers, F.col("reader_id"), "lagging_readers", "lagging_reader_ids"
        ),
        _count_and_collect_first(
            failed, F.col("table_name"), "failed_tables", "failed_table_names"
        ),
        _count_and_collect_first(
            untested, F.col("table_name"), "untested_tables", "untested_table_names"
        ),
        tables.groupBy("workload_id").agg(F.count("*").alias("tables")),
    ]
    count_columns = [
        "blocked_pins",
        "lagging_readers",
        "failed_tables",
        "untested_tables",
        "tables",
    ]
    joined = reduce(
        lambda acc, df: merge_join(acc, df, "workload_id", "left"), summaries, readiness
    )
    return Assessment(
        _with_upgrade_decision(joined.fillna(0, count_columns)),
        blockers,
        readers,
        tables,
    )


def check_output_parity(
    notebooks: DataFrame, workloads: DataFrame, parity_results: DataFrame
) -> DataFrame:
    """Return each workload's distinct output tables with an ``outcome`` of 'passed', 'failed' or 'untested'."""
    output_tables = (
        notebooks.select(
            "workload_id", F.explode("outputs.table_name").alias("table_name")
        )
        .dropna()
        .distinct()
    )
    workload_tables = skew_join(
        output_tables,
        workloads.select("workload_id"),
        ["workload_id"],
        "semi",
        split_by="table_name",
    )
    table_results = materialize(parity_results.select("table_name", "passed"))
    outcome = first_match(
        [(F.col("passed"), "passed"), (~F.col("passed"), "failed")], "untested"
    )
    joined = skew_join(
        workload_tables, table_results, ["table_name"], "left", split_by="workload_id"
    )
    return joined.select("workload_id", "table_name", outcome.alias("outcome"))


def report_cutover(assessment: Assessment, target: str) -> DataFrame:
    """Write each assessment section as JSON under the new directory ``target`` and return the workloads section."""
    sections = assessment._asdict()
    write_tasks = [
        partial(store_json, sections.pop("workloads"), f"{target}/workloads")
    ]
    write_tasks += [
        partial(write_json, df, f"{target}/{name}") for name, df in sections.items()
    ]
    return run_concurrently(assessment.workloads.sparkSession, write_tasks)[0]


def _count_and_collect_first(
    rows: DataFrame, entry: Column, count_column: str, first: str
) -> DataFrame:
    """Count rows per workload and collect the first ``SHOWN`` sorted entries into the column named by ``first``.

    Each task applies the limit locally before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("workload_id").orderBy("entry"))
    top_entries = (
        rows.select("workload_id", entry.alias("entry"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= SHOWN)
    )
    entry_lists = top_entries.groupBy("workload_id").agg(
        F.sort_array(F.collect_list("entry")).alias(first)
    )
    return merge_join(
        rows.groupBy("workload_id").agg(F.count("*").alias(count_column)),
        entry_lists,
        "workload_id",
    )


def _with_upgrade_decision(workloads: DataFrame) -> DataFrame:
    all_compared = (F.col("tables") > 0) & (F.col("untested_tables") == 0)
    parity = first_match(
        [(F.col("failed_tables") > 0, "fail"), (all_compared, "pass")], "not_evaluated"
    )
    is_ready = F.col("verdict").isin("ready", "ready_with_changes")
    upgrade_path = F.concat(
        F.array("source_version"), "stops", F.array("target_version")
    )
    return workloads.withColumns(
        {
            "bridge_settings": F.transform(
                "bridge_settings",
                lambda setting: make_struct(setting=setting, temporary=True),
            ),
            "upgrade_path": F.when(
                F.isnotnull("source_version") & F.isnotnull("target_version"),
                upgrade_path,
            ),
            "parity": parity,
            "may_cut_over": is_ready
            & (F.col("lagging_readers") == 0)
            & (parity == "pass"),
        }
    ).drop("stops")
