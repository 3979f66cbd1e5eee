"""Migration coverage metrics: the share of a notebook's required edits applied, and of its cells run in a trial."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.arithmetic import rounded_ratio
from lakewright.functions.logic import first_match, is_true, let, make_struct
from lakewright.notebooks.ansi import ANSI_OFF, ANSI_PATTERNS
from lakewright.notebooks.cells import (
    parse_cells_by_extension,
    is_executable,
    logical,
    with_cells,
)
from lakewright.notebooks.mapping import LEGACY_CATALOG
from lakewright.notebooks.references import legacy_catalog_patterns, reference_key
from lakewright.notebooks.search import find_sites_in_cells
from lakewright.operators.selection import with_non_null_column
from lakewright.sources.landing import scan_landing_files

CATEGORIES = ("ansi", "metastore")
SITE_POSITION_FIELDS = ("cell_index", "line_index", "column_index")
RUN_OUTCOME_SCHEMA = (
    "file_path string, result_state string, error_text string, first_failing_cell int"
)


def coverage_ratio(covered: Column, total: Column) -> Column:
    """Return ``covered / total`` rounded to four decimal places, or 1 if ``total`` is zero."""
    return F.coalesce(rounded_ratio(covered, total, 4), F.lit(1.0))


def capped_residuals(required: Column, remaining: Column) -> Column:
    """Return the first ``remaining`` sites for each ``site_key``, capped at that key's count in ``required``.

    Both arrays are concatenated and sorted, so each key's run of required sites precedes and caps its remaining run.
    """

    def tag_sites(sites: Column, is_remaining: bool) -> Column:
        return F.transform(
            sites,
            lambda site: make_struct(
                run=make_struct(key=site["site_key"], late=is_remaining), site=site
            ),
        )

    def cap_runs(sorted_sites: Column) -> Column:
        def index_if_run_start(item: Column, index: Column) -> Column:
            return F.when(
                ~item["run"].eqNullSafe(F.get(sorted_sites, index - 1)["run"]), index
            )

        def slice_runs(run_starts: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                follows_required = (
                    F.get(sorted_sites, start - 1)["run"]["key"]
                    == F.get(sorted_sites, start)["run"]["key"]
                )
                length = F.least(
                    F.get(run_starts, run_index + 1) - start,
                    start - F.get(run_starts, run_index - 1),
                )
                return F.when(
                    follows_required, F.slice(sorted_sites, start + 1, length)["site"]
                )

            return F.flatten(F.array_compact(F.transform(run_starts, slice_run)))

        return let(
            F.array_append(
                F.array_compact(F.transform(sorted_sites, index_if_run_start)),
                F.size(sorted_sites),
            ),
            slice_runs,
        )

    return let(
        F.sort_array(F.concat(tag_sites(required, False), tag_sites(remaining, True))),
        cap_runs,
    )


@cache
def compared_texts(legacy_catalog: str = LEGACY_CATALOG) -> Column:
    """Return a struct of required site counts by category and ``residual_sites``, or null if either text is unreadable.

    Disabling ANSI mode resolves every ANSI site; otherwise all ANSI sites in the migrated text are residual. Residual
    legacy references are capped at the number of references to the same table in the original.
    """
    legacy_patterns = legacy_catalog_patterns(legacy_catalog)

    def categorize_site(site: Column) -> Column:
        is_reference = site["pattern"].isin(
            [pattern.name for pattern in legacy_patterns]
        )
        return make_struct(
            **{name: site[name] for name in SITE_POSITION_FIELDS},
            site_key=F.when(
                is_reference, reference_key(site["matched_text"])
            ).otherwise(site["pattern"]),
            category=first_match(
                [
                    (is_reference, "metastore"),
                    (site["pattern"] == ANSI_OFF.name, "flag"),
                ],
                "ansi",
            ),
            snippet=site["snippet"],
        )

    def extract_sites(text: Column) -> Column:
        return F.transform(
            find_sites_in_cells(
                parse_cells_by_extension(text),
                [*ANSI_PATTERNS, *legacy_patterns, ANSI_OFF],
            ),
            categorize_site,
        )

    def compare_sites(site_arrays: Column) -> Column:
        original = site_arrays[0]
        migrated = site_arrays[1]
        ansi_sites = F.when(
            F.array_contains(migrated["category"], "flag"), F.array()
        ).otherwise(_filter_by_category(migrated, "ansi"))
        reference_sites = capped_residuals(
            _filter_by_category(original, "metastore"),
            _filter_by_category(migrated, "metastore"),
        )
        required_counts = {
            f"{name}_required": F.size(_filter_by_category(original, name))
            for name in CATEGORIES
        }
        comparison = make_struct(
            **required_counts,
            residual_sites=F.sort_array(F.concat(ansi_sites, reference_sites)),
        )
        return F.when(original.isNotNull() & migrated.isNotNull(), comparison)

    return let(
        F.transform(F.array("source_text", "migrated_text"), extract_sites),
        compare_sites,
    )


def residual_sites(
    notebooks: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return the sites that still need manual fixes, for notebooks with readable source and migrated texts."""
    return change_coverage(notebooks, legacy_catalog).select(
        "notebook_id", F.inline("residual_sites")
    )


def change_coverage(
    notebooks: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return a nested report of per-category metrics and ``residual_sites`` for each notebook with both texts readable.

    The report is computed within each row, so each text is parsed once and no shuffle is needed.
    """
    return (
        with_non_null_column(notebooks, "compared", compared_texts(legacy_catalog))
        .select("notebook_id", "file_path", "compared.*")
        .withColumns(
            {
                f"{name}_residual": F.size(
                    _filter_by_category(F.col("residual_sites"), name)
                )
                for name in CATEGORIES
            }
        )
        .select(
            "notebook_id",
            "file_path",
            *(_coverage_metrics([name]).alias(name) for name in CATEGORIES),
            _coverage_metrics(CATEGORIES).alias("overall"),
            "residual_sites",
        )
    )


def _filter_by_category(sites: Column, category: str) -> Column:
    return F.filter(sites, lambda site: site["category"] == category)


def _coverage_metrics(categories: Sequence[str]) -> Column:
    """Build the metrics struct. Counts are summed first, so new sites in one category offset resolved ones in another."""
    required = sum(F.col(f"{name}_required") for name in categories).cast("bigint")
    residual = sum(F.col(f"{name}_residual") for name in categories).cast("bigint")
    resolved = F.greatest(required - residual, F.lit(0))
    return make_struct(
        required=required,
        residual=residual,
        resolved=resolved,
        coverage=coverage_ratio(resolved, required),
    )


def coverage_by_category(reports: DataFrame) -> DataFrame:
    """Unpivot :func:`change_coverage` reports to one row per notebook and category."""
    unpivoted_df = reports.unpivot(
        "notebook_id", [*CATEGORIES, "overall"], "category", "figures"
    )
    return unpivoted_df.select("notebook_id", "category", "figures.*")


def read_run_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``last_run`` of each ``file_path`` from a scheduler's JSON Lines trial run reports."""
    outcomes_df = scan_landing_files(spark, path, RUN_OUTCOME_SCHEMA, "json")
    return outcomes_df.select(
        "file_path", F.struct(*outcomes_df.drop("file_path").columns).alias("last_run")
    )


def execution_coverage(notebooks: DataFrame) -> DataFrame:
    """Return the outcome and share of cells executed for each notebook with a trial run and a readable migrated text.

    A successful run counts every executable cell. A failed run counts those before the failing cell, or none if the
    failing cell is unknown.
    """

    def is_executable_cell(cell: Column) -> Column:
        return let(
            logical(cell["text"]),
            lambda text: is_executable(text, cell["cell_language"]),
        )

    runs_df = with_cells(
        notebooks.filter(F.isnotnull("last_run")), "migrated_text"
    ).select(
        "notebook_id",
        "file_path",
        "last_run.*",
        F.filter("cells", is_executable_cell)["cell_index"].alias("indices"),
    )
    succeeded = is_true(F.col("result_state") == "SUCCESS") & ~is_true(
        F.col("error_text") != ""
    )
    executed_indices = F.filter(
        "indices", lambda index: succeeded | (index < F.col("first_failing_cell"))
    )
    counts_df = runs_df.select(
        *runs_df.drop("indices").columns,
        succeeded.alias("succeeded"),
        F.size("indices").cast("bigint").alias("executable_cells"),
        F.size(executed_indices).cast("bigint").alias("executed_cells"),
    )
    return counts_df.withColumn(
        "coverage", coverage_ratio(F.col("executed_cells"), F.col("executable_cells"))
    )
