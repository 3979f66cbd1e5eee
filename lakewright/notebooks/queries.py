"""Predefined scans and rewrites of the ``notebooks`` table in a data directory.

All output is written to a new path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewright.notebooks import ansi, jobs, references
from lakewright.notebooks.cells import split_cells
from lakewright.notebooks.changes import build_change_log
from lakewright.notebooks.inputs import load_mappings, load_notebooks
from lakewright.plans.workspace import new_temp_path


def notebook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell with its language, its lines and an ``executable`` flag.

    All other notebook jobs parse files the same way. Unreadable files produce no rows.
    """
    return split_cells(load_notebooks(spark, data_dir))


def ansi_site_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every site whose behaviour changes under ANSI mode.

    Returns one row per cast, date parse, integer division, insert or quoted number in a code line, with its position
    and confidence level. The findings are also written as JSON.
    """
    findings = jobs.report_ansi_sites(
        load_notebooks(spark, data_dir), new_temp_path(spark, "ansi-sites")
    )
    return findings.drop("file_path")


def ansi_remediation_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each notebook's ANSI-sensitive sites by construct and choose a remediation."""
    return ansi.choose_remediation(load_notebooks(spark, data_dir))


def ansi_cast_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the casts in all notebooks to ``try_cast``, which returns null on error.

    Comments and markdown are rewritten too. Counts are reported for every readable notebook, and .py files are
    written out.
    """
    return jobs.remediate_casts(
        load_notebooks(spark, data_dir), new_temp_path(spark, "casts")
    ).drop("file_path")


def ansi_flag_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a cell that disables ANSI mode to every .py notebook.

    Unlike the cast rewrite, this preserves the legacy behaviour of every construct, but it only defers the real fix.
    """
    report = jobs.remediate_with_flag(
        load_notebooks(spark, data_dir), new_temp_path(spark, "ansi-flag")
    )
    return report.drop("file_path")


def mapping_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a draft old-to-new mapping for the legacy table names that the notebooks reference.

    Each new name uses the placeholder catalog 'TODO', which must be replaced manually.
    """
    return jobs.write_mapping_draft(
        load_notebooks(spark, data_dir), new_temp_path(spark, "mapping-draft")
    )


def shadowed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that each notebook defines locally.

    A common table expression or temporary view shadows a table of the same name, so table renaming skips these names.
    """
    return references.find_shadowed_names(load_notebooks(spark, data_dir))


def legacy_reference_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every reference to the legacy catalog in executable code.

    This includes backtick-quoted names, names containing whitespace and USE statements, which table renaming cannot
    fix.
    """
    return references.find_legacy_ref_sites(load_notebooks(spark, data_dir))


def unmapped_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the legacy table names that are missing from each notebook's mapping.

    Returns one row per cell and distinct spelling. These references would not be renamed, so complete the mapping
    first.
    """
    return references.find_unmapped_refs(
        load_notebooks(spark, data_dir), load_mappings(spark, data_dir)
    )


def table_reference_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the legacy table references in each notebook using its workload's mapping.

    Renames are counted by reference form. The .py files are written out along with a list of the unmapped names.
    """
    notebooks = load_notebooks(spark, data_dir)
    mapping = load_mappings(spark, data_dir)
    return jobs.remap_references(
        notebooks, mapping, new_temp_path(spark, "remap")
    ).drop("file_path")


def rewrite_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line that the cast rewrite or table renaming would change.

    Review this before running either rewrite. Nothing is written.
    """
    return build_change_log(
        load_notebooks(spark, data_dir), load_mappings(spark, data_dir)
    ).drop("file_path")


def ansi_flag_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the migrated notebooks that still disable ANSI mode, and remove the flag where possible.

    ``action`` is 'drop' if the flag is simply removed, 'rewrite' if casts are also rewritten to ``try_cast``, or
    'keep' if other sites must be fixed manually first.
    """
    migrated = (
        load_notebooks(spark, data_dir)
        .drop("source_text")
        .withColumnRenamed("migrated_text", "source_text")
    )
    return jobs.retire_flag(migrated, new_temp_path(spark, "flag-retirement")).drop(
        "file_path", "changes", "by_hand"
    )
