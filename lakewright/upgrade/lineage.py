"""Extract table lineage from a workload's code and compare it with the tables the workload declares.

Upgrade waves and cutover groups are computed from the declared tables, so an undeclared table is a dependency that
planning does not account for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, is_true, make_struct
from lakewright.functions.text import strip, unicode_regex
from lakewright.notebooks.cells import logical, with_cells
from lakewright.notebooks.mapping import LEGACY_CATALOG, workload_mappings
from lakewright.notebooks.references import local_names, reference_key
from lakewright.notebooks.search import Pattern
from lakewright.plans.skew import merge_join, skew_join
from lakewright.plans.workspace import materialize_if_large
from lakewright.upgrade.dependencies import get_table_usage

# One pattern per access type, matching the keyword or call before a table name. Group 1 captures the name.
_TABLE_NAME_PATTERN = r"(`?[a-z_][\w`]*+(?:\s*+\.\s*+[\w`]++)*+)"
ACCESS_PATTERNS = (
    Pattern(
        "read",
        rf"""(?:\b(?:from|join)\s++|\.table\(\s*+['"]){_TABLE_NAME_PATTERN}""",
        starts="fj.",
    ),
    Pattern(
        "write",
        r"(?:\b(?:into|update|table)\s++(?:table\s++|if\s++(?:not\s++)?exists\s++)?"
        rf"""|\.saveAsTable\(\s*+['"]){_TABLE_NAME_PATTERN}""",
        starts="iut.",
    ),
)
_PYTHON_IMPORT_PATTERN = r"from\h++\S++\h++import\b"


def extract_table_lineage(
    notebooks: DataFrame, workloads: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return one row per workload, table and ``access`` type, with a ``notebooks`` count and a ``declared`` flag.

    Names are lower-cased, qualified with the legacy catalog and the workload's default database, and then replaced
    with their new names if the workload's mapping has an entry. Names defined within the notebook are excluded.
    """
    database = F.nullif(F.lower(strip(F.col("default_database"))), F.lit("")).alias(
        "database"
    )
    references = materialize_if_large(_extract_table_references(notebooks))
    default_databases = workloads.select("workload_id", database)
    with_database = skew_join(
        references, default_databases, ["workload_id"], "inner", split_by="notebook_id"
    )
    num_parts = F.size(F.split("name", r"\."))
    qualifier = first_match(
        [(num_parts == 1, F.col("database")), (num_parts == 2, legacy_catalog)]
    )
    qualified = with_database.withColumn(
        "old_name", F.concat_ws(".", qualifier, "name")
    )

    mapping = workload_mappings(workloads, legacy_catalog)
    lineage = (
        skew_join(
            qualified,
            mapping,
            ["workload_id", "old_name"],
            "left",
            split_by="notebook_id",
        )
        .groupBy(
            "workload_id",
            F.coalesce(F.lower("new_name"), "old_name").alias("table_name"),
            "access",
        )
        .agg(F.count_distinct("notebook_id").alias("notebooks"))
    )
    is_declared = is_true(
        F.when(F.col("access") == "read", F.col("reads")).otherwise(F.col("writes"))
    )
    joined = merge_join(
        lineage, get_table_usage(workloads), ["workload_id", "table_name"], "left"
    )
    return joined.select(*lineage.columns, is_declared.alias("declared"))


def _extract_table_references(notebooks: DataFrame) -> DataFrame:
    """Return each cell's distinct ``(access, name)`` references, excluding names shadowed within the notebook."""

    def find_references(pattern: Pattern) -> Column:
        names = F.transform(
            F.regexp_extract_all("code", pattern.compiled), reference_key
        )
        return F.transform(
            F.array_except(names, "local_names"),
            lambda name: make_struct(access=pattern.name, name=name),
        )

    return (
        with_cells(notebooks)
        .withColumn("local_names", local_names(F.col("cells")))
        .select(
            "notebook_id",
            "workload_id",
            "local_names",
            F.explode(F.transform("cells", _extract_code)).alias("code"),
        )
        .select(
            "notebook_id",
            "workload_id",
            F.inline(F.concat(*map(find_references, ACCESS_PATTERNS))),
        )
    )


def _extract_code(cell: Column) -> Column:
    """Return a cell's code lines, excluding Python ``from ... import`` statements, or null for a markdown cell."""

    def remove_ignored_lines(comment_prefix: str) -> Column:
        ignored_line_pattern = (
            rf"(?m)^\h*+(?:(?:%|{comment_prefix}|{_PYTHON_IMPORT_PATTERN}).*)?\n"
        )
        return F.regexp_replace(
            logical(cell["text"]),
            unicode_regex(ignored_line_pattern, ignore_case=True),
            "",
        )

    language = cell["cell_language"]
    return first_match(
        [
            (language == "sql", remove_ignored_lines("--")),
            (language != "md", remove_ignored_lines("#")),
        ]
    )
