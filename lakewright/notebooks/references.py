"""Find legacy catalog table references and locally defined names in notebooks."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import let
from lakewright.functions.text import unicode_regex
from lakewright.notebooks.cells import explode_cells, logical, parse_cells
from lakewright.notebooks.mapping import LEGACY_CATALOG
from lakewright.notebooks.search import Pattern, find_sites, fold_case
from lakewright.plans.skew import KEY_SAMPLE_FRACTION, skew_join

# Patterns for CTE and temporary view definitions. Group 1 captures the name. A match may span multiple lines of a cell.
LOCAL_DEFINITION_PATTERNS = (
    Pattern(
        "first common table", r"\bwith\s+([a-z_]\w*)\s+as\s*\(", ["with"], starts="w"
    ),
    Pattern("further common table", r",\s*([a-z_]\w*)\s+as\s*\(", [","]),
    Pattern(
        "SQL view",
        r"create\s+(?:or\s+replace\s+)?(?:global\s+)?temp(?:orary)?\s+view\s+([a-z_]\w*)",
        ["view"],
    ),
    Pattern(
        "DataFrame view",
        r"""createOrReplaceTempView\s*\(\s*["']([a-z_]\w*)""",
        ["tempview"],
    ),
)


def legacy_catalog_patterns(
    legacy_catalog: str = LEGACY_CATALOG,
) -> tuple[Pattern, Pattern]:
    """Return patterns for legacy table names (allowing backticks and whitespace) and ``USE`` statements."""
    catalog = re.escape(legacy_catalog)
    hints = [legacy_catalog]
    starts = f"`{legacy_catalog[0]}"
    return (
        Pattern(
            "name",
            rf"(?<![\w.`])`?{catalog}`?\s*\.\s*`?[a-z_]\w*`?\s*\.\s*`?[a-z_]\w*`?",
            hints,
            starts,
        ),
        Pattern("use", rf"(?<![\w.`])use\s+`?{catalog}`?\b", hints, starts="u"),
    )


def reference_key(matched_text: Column) -> Column:
    """Normalize a reference by lowercasing it and removing backticks and whitespace."""
    return F.regexp_replace(F.lower(matched_text), unicode_regex(r"[`\s]"), "")


def find_legacy_ref_sites(
    notebooks: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return one row per legacy catalog reference in a code line."""
    return find_sites(
        explode_cells(notebooks), legacy_catalog_patterns(legacy_catalog)
    ).select(
        "notebook_id",
        "cell_index",
        "line_index",
        "column_index",
        F.col("pattern").alias("form"),
        "matched_text",
        reference_key(F.col("matched_text")).alias("reference_key"),
        "snippet",
    )


def local_names(cells: Column) -> Column:
    """Return the distinct lowercase names of the CTEs and temporary views defined in the cells."""

    def extract_defined_names(text: Column, folded: Column) -> Column:
        matches = (
            F.when(
                pattern.hinted_in(folded),
                F.regexp_extract_all(logical(text), pattern.compiled),
            ).otherwise(F.array())
            for pattern in LOCAL_DEFINITION_PATTERNS
        )
        return F.concat(*matches)

    texts = F.filter(cells, lambda cell: cell["cell_language"] != "md")["text"]
    names = F.transform(
        texts,
        lambda text: let(
            fold_case(text), lambda folded: extract_defined_names(text, folded)
        ),
    )
    return F.array_distinct(F.transform(F.flatten(names), lambda name: F.lower(name)))


def find_shadowed_names(notebooks: DataFrame) -> DataFrame:
    """Return one row per notebook and local name. Local names shadow tables and must not be renamed."""
    return notebooks.select(
        "notebook_id", F.explode(local_names(parse_cells())).alias("local_name")
    )


def _extract_legacy_names(
    notebooks: DataFrame, legacy_catalog: str, *extra_cols: str
) -> DataFrame:
    """Extract the distinct spellings of plain three-part legacy names from each cell, including its comments."""
    catalog = re.escape(legacy_catalog)
    name_regex = unicode_regex(
        rf"{catalog}(?<![\w.]{catalog})\.[a-z_]\w*\.[a-z_]\w*", ignore_case=True
    )
    spellings = F.array_distinct(F.regexp_extract_all("text", F.lit(name_regex), 0))
    return (
        explode_cells(notebooks, *extra_cols)
        .filter(F.col("cell_language") != "md")
        .withColumn("matched_text", F.explode(spellings))
        .withColumn("old_name", F.lower("matched_text"))
    )


def build_draft_mapping(
    notebooks: DataFrame,
    target_catalog: str = "TODO",
    legacy_catalog: str = LEGACY_CATALOG,
) -> DataFrame:
    """Map each referenced legacy name to a draft name with the same database and table in ``target_catalog``."""
    draft_name = F.concat(
        F.lit(f"{target_catalog}."), F.substring_index("old_name", ".", -2)
    )
    return (
        _extract_legacy_names(notebooks, legacy_catalog)
        .select("old_name")
        .distinct()
        .withColumn("draft_name", draft_name)
    )


def find_unmapped_refs(
    notebooks: DataFrame, mapping: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return the legacy names, as written, that are missing from the workload's mapping, per notebook and cell."""
    unmapped = skew_join(
        _extract_legacy_names(notebooks, legacy_catalog, "workload_id"),
        mapping.select("workload_id", "old_name"),
        ["workload_id", "old_name"],
        "left_anti",
        split_by="notebook_id",
        key_source=lambda: _extract_legacy_names(
            notebooks.sample(KEY_SAMPLE_FRACTION), legacy_catalog, "workload_id"
        ),
    )
    return unmapped.select("notebook_id", "cell_index", "matched_text")
