"""End-to-end migration pipeline for a set of notebooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match
from lakewright.migration.coverage import change_coverage
from lakewright.notebooks.ansi import (
    remediation_for_cells,
    with_setting_cell,
    with_try_casts,
)
from lakewright.notebooks.cells import (
    assemble_source,
    split_exported_source,
    has_extension,
)
from lakewright.notebooks.corpus import write_sources
from lakewright.notebooks.jobs import report_skipped
from lakewright.notebooks.renaming import NAME_FORMS, rename_in_sources
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.skew import merge_join
from lakewright.sources.files import store_json, store_parquet


def build_migrated_sources(notebooks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each .py notebook before and after renaming its tables and applying the ANSI fix chosen for the original."""
    py_notebooks = notebooks.filter(has_extension(".py"))
    renamed_text = F.col("new_text")
    remediation = F.col("remediation")
    fixes = [
        (remediation == "cast", with_try_casts(renamed_text)),
        (
            remediation == "flag",
            assemble_source(with_setting_cell(split_exported_source(renamed_text))),
        ),
    ]
    return (
        rename_in_sources(py_notebooks, mapping)
        .withColumn("remediation", remediation_for_cells(F.col("cells")))
        .select(
            "notebook_id",
            "file_path",
            sum(map(F.col, NAME_FORMS.values())).alias("names_rewritten"),
            remediation,
            "old_text",
            first_match(fixes, renamed_text).alias("new_text"),
        )
    )


def migrate_notebooks(
    notebooks: DataFrame, mapping: DataFrame, target: str, min_coverage: float = 1.0
) -> DataFrame:
    """Write the output of :func:`build_migrated_sources` and return it joined with its coverage metrics.

    The new folder ``target`` receives the standard rewrite outputs ``sources``, ``report`` and ``skipped``, plus
    ``coverage``, which holds a JSON report per notebook listing the sites that still need manual fixes.
    """
    migrated_df = store_parquet(
        build_migrated_sources(notebooks, mapping), f"{target}/report"
    )
    texts_df = migrated_df.withColumnsRenamed(
        {"old_text": "source_text", "new_text": "migrated_text"}
    )
    write_tasks = [
        lambda: store_json(change_coverage(texts_df), f"{target}/coverage"),
        lambda: write_sources(migrated_df, "new_text", f"{target}/sources"),
        lambda: report_skipped(notebooks, target),
    ]
    reports_df, *_ = run_concurrently(notebooks.sparkSession, write_tasks)
    overall_df = reports_df.select(
        "notebook_id", "overall.required", "overall.residual", "overall.coverage"
    )
    joined_df = merge_join(
        migrated_df.drop("old_text"), overall_df, "notebook_id", "left"
    )
    return joined_df.withColumn("meets_gate", F.col("coverage") >= min_coverage)
