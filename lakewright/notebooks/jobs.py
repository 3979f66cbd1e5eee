"""Notebook jobs that write output. ``target`` must be a new directory; source files are never modified.

A rewrite job writes the new .py files to ``target/sources`` in their original layout, its report to
``target/report``, and the list of unreadable files and their errors to ``target/skipped``. Without a ``target``
it does a dry run: it returns the same report and warns about skipped files, but writes nothing.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.notebooks.ansi import (
    detect_ansi_sites,
    inject_setting_cell,
    rewrite_casts,
)
from lakewright.notebooks.cells import find_unreadable_notebooks
from lakewright.notebooks.corpus import write_sources
from lakewright.notebooks.references import build_draft_mapping, find_unmapped_refs
from lakewright.notebooks.renaming import remap_table_refs
from lakewright.notebooks.retirement import plan_flag_retirement
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.workspace import materialize
from lakewright.sources.files import store_json, store_parquet, write_csv, write_json

log = logging.getLogger(__name__)


def report_skipped(notebooks: DataFrame, target: str | None) -> None:
    """List unreadable notebooks in ``target/skipped`` if ``target`` is set, and log a warning if there are any."""
    skipped = (
        find_unreadable_notebooks(notebooks)
        if target is None
        else store_json(find_unreadable_notebooks(notebooks), f"{target}/skipped")
    )
    if skipped_count := skipped.count():
        log.warning(
            "Skipped %d unreadable files, such as %s",
            skipped_count,
            skipped.first()["file_path"],
        )


def publish_sources(
    notebooks: DataFrame, rewritten: DataFrame, target: str | None
) -> DataFrame:
    """Store the rewrite report and write each ``new_text`` as a source file, unless this is a dry run."""
    if target is None:
        report_skipped(notebooks, target)
        return rewritten
    write_tasks = [
        lambda: store_parquet(rewritten, f"{target}/report"),
        lambda: report_skipped(notebooks, target),
    ]
    report, _ = run_concurrently(notebooks.sparkSession, write_tasks)
    write_sources(report, "new_text", f"{target}/sources")
    return report


def report_ansi_sites(notebooks: DataFrame, target: str) -> DataFrame:
    """Write every ANSI-sensitive site as JSON, and return the findings."""
    return store_json(detect_ansi_sites(notebooks), target)


def remediate_casts(notebooks: DataFrame, target: str | None = None) -> DataFrame:
    """Rewrite all explicit casts to ``try_cast``, which returns null on error."""
    return publish_sources(notebooks, rewrite_casts(notebooks), target)


def remediate_with_flag(notebooks: DataFrame, target: str | None = None) -> DataFrame:
    """Add a cell that disables ANSI mode to each .py notebook."""
    return publish_sources(notebooks, inject_setting_cell(notebooks), target)


def retire_flag(notebooks: DataFrame, target: str | None = None) -> DataFrame:
    """Remove the lines that disable ANSI mode from .py notebooks that no longer need them.

    ``target/changes`` lists every removed or changed line for review. ``target/kept`` lists the notebooks that retain
    the flag and the sites to fix manually. It includes notebooks in other formats, even if they have no such sites.
    """
    report = publish_sources(notebooks, plan_flag_retirement(notebooks), target)
    if target is not None:
        write_tasks = [
            lambda: write_json(
                report.select("notebook_id", "file_path", F.inline("changes")),
                f"{target}/changes",
            ),
            lambda: write_json(
                report.filter(F.isnull("new_text")).drop("new_text", "changes"),
                f"{target}/kept",
            ),
        ]
        run_concurrently(notebooks.sparkSession, write_tasks)
    return report


def remap_references(
    notebooks: DataFrame, mapping: DataFrame, target: str | None = None
) -> DataFrame:
    """Rename references to mapped legacy tables. Unmapped ones are left unchanged and listed in ``target/unmapped``."""
    if target is None:
        return publish_sources(notebooks, remap_table_refs(notebooks, mapping), target)
    write_tasks = [
        lambda: publish_sources(
            notebooks, remap_table_refs(notebooks, mapping), target
        ),
        lambda: write_json(
            find_unmapped_refs(notebooks, mapping), f"{target}/unmapped"
        ),
    ]
    report, _ = run_concurrently(notebooks.sparkSession, write_tasks)
    return report


def write_mapping_draft(
    notebooks: DataFrame, target: str, target_catalog: str = "TODO"
) -> DataFrame:
    """Write a draft mapping as CSV, sorted by old name, and return it. The edited CSV can be used as the mapping."""
    draft = materialize(build_draft_mapping(notebooks, target_catalog)).orderBy(
        "old_name"
    )
    write_csv(draft.withColumnRenamed("draft_name", "new_name"), target)
    return draft
