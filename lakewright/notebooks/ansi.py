"""Detect code whose behaviour changes under ANSI casting and arithmetic, and fix it with try_cast or a session flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.collections import lookup_value
from lakewright.functions.logic import any_of, first_match, let
from lakewright.functions.text import unicode_regex
from lakewright.notebooks.cells import (
    MARKER,
    assemble_source,
    explode_cells,
    has_code,
    has_extension,
    is_readable,
    logical,
    with_cells,
)
from lakewright.notebooks.search import Pattern, find_sites, fold_case
from lakewright.operators.selection import filter_without_pushdown
from lakewright.plans.skew import merge_join

# Patterns for ANSI-sensitive constructs, and the confidence that a match is a real risk.
EXPLICIT_CAST = Pattern(
    "EXPLICIT_CAST", r"(?<!\w)cast\s*\(", hints=["cast"], starts="c"
)
ANSI_PATTERNS = (
    EXPLICIT_CAST,
    Pattern(
        "DATE_PARSE",
        r"\b(to_date|to_timestamp|to_unix_timestamp|unix_timestamp)\s*\(",
        hints=["to_date", "_timestamp"],
        starts="tu",
    ),
    Pattern("INT_DIVISION", r"\bdiv\b", hints=["div"], starts="d"),
    Pattern(
        "INSERT_TYPED", r"\binsert\s+(into|overwrite)\b", hints=["insert"], starts="i"
    ),
    Pattern(
        "IMPLICIT_NUMERIC",
        r"""['"]\d+(\.\d+)?['"]\s*[-+*/]|[-+*/]\s*['"]\d+(\.\d+)?['"]""",
        hints=["'", '"'],
        starts="'\"-+*/",
    ),
)
CONFIDENCE = {
    "EXPLICIT_CAST": "high",
    "DATE_PARSE": "high",
    "INT_DIVISION": "medium",
    "INSERT_TYPED": "medium",
    "IMPLICIT_NUMERIC": "low",
}

ANSI_OFF_LINE = 'spark.conf.set("spark.sql.ansi.enabled", "false")'
ANSI_OFF = Pattern(
    "ANSI_OFF",
    r"\A(?=.*spark\.sql\.ansi\.enabled).*\bfalse\b",
    ["spark.sql.ansi.enabled"],
)

# Multiline equivalent of EXPLICIT_CAST. The literal comes first so the regex engine can skip ahead quickly.
_CAST_CALL = unicode_regex(r"cast(?<!\wcast)(?=\h*\()", ignore_case=True)


def detect_ansi_sites(notebooks: DataFrame) -> DataFrame:
    """Return one row per ANSI-sensitive match in a code line, including in trailing comments and string literals."""
    return find_sites(explode_cells(notebooks, "file_path"), ANSI_PATTERNS).select(
        "notebook_id",
        "file_path",
        "cell_index",
        "line_index",
        "column_index",
        F.col("pattern").alias("construct"),
        lookup_value(F.col("pattern"), CONFIDENCE).alias("confidence"),
        "cell_language",
        "snippet",
    )


def choose_remediation(notebooks: DataFrame) -> DataFrame:
    """Count each readable notebook's sites by construct and choose a ``remediation``: 'none', 'cast' or 'flag'.

    Rewriting casts is sufficient when all sites are explicit casts. Any other construct requires the session flag.
    """
    count_exprs = {
        construct.name.lower(): F.count_if(F.col("pattern") == construct.name)
        for construct in ANSI_PATTERNS
    }
    site_counts = (
        find_sites(explode_cells(notebooks), ANSI_PATTERNS)
        .groupBy("notebook_id")
        .agg(
            *(count.alias(name) for name, count in count_exprs.items()),
            F.count("*").alias("sites"),
        )
    )
    total_sites = F.col("sites")
    remediation = first_match(
        [(total_sites == 0, "none"), (total_sites == F.col("explicit_cast"), "cast")],
        "flag",
    )
    readable_ids = filter_without_pushdown(notebooks, is_readable()).select(
        "notebook_id"
    )
    return (
        merge_join(readable_ids, site_counts, "notebook_id", "left")
        .fillna(0)
        .withColumn("remediation", remediation)
    )


def remediation_for_cells(cells: Column) -> Column:
    """Compute the same ``remediation`` as :func:`choose_remediation`, using a row-level expression."""

    def line_remediation(line: Column, language: Column) -> Column:
        def classify_line(folded_line: Column) -> Column:
            has_cast, *other_matches = (
                p.hinted_in(folded_line) & F.regexp_like(line, p.compiled)
                for p in ANSI_PATTERNS
            )
            return first_match([(any_of(other_matches), "flag"), (has_cast, "cast")])

        return let(
            let(fold_case(line), classify_line),
            lambda fix: F.when(fix.isNotNull() & has_code(line, language), fix),
        )

    def cell_remediations(cell: Column) -> Column:
        return F.transform(
            F.split(logical(cell["text"]), "\n"),
            lambda line: line_remediation(line, cell["cell_language"]),
        )

    # 'flag' sorts after 'cast', so array_max gives it precedence.
    return F.coalesce(
        F.array_max(F.flatten(F.transform(cells, cell_remediations))), F.lit("none")
    )


def _mark_casts(text: Column) -> Column:
    return F.regexp_replace(text, _CAST_CALL, f"{MARKER}$0")


def _replace_marks_with_try_prefix(marked_text: Column) -> Column:
    return F.replace(
        F.replace(marked_text, F.lit(f"{MARKER}CAST"), F.lit("TRY_CAST")),
        F.lit(MARKER),
        F.lit("try_"),
    )


def with_try_casts(text: Column) -> Column:
    """Replace each ``cast(`` in the cell text with ``try_cast(``. The rewrite is idempotent."""
    return _replace_marks_with_try_prefix(_mark_casts(text))


def rewrite_casts(notebooks: DataFrame) -> DataFrame:
    """Count the rewritten casts and changed cells per readable notebook, and return the new text for .py files."""
    marked_notebooks = with_cells(notebooks).withColumn(
        "marked", F.transform("cells.text", _mark_casts)
    )
    changed_cells = F.filter("marked", lambda text: text.contains(MARKER))
    return marked_notebooks.select(
        "notebook_id",
        "file_path",
        F.regexp_count(F.concat_ws("", changed_cells), F.lit(MARKER))
        .cast("bigint")
        .alias("sites_rewritten"),
        F.size(changed_cells).cast("bigint").alias("cells_changed"),
        F.when(
            has_extension(".py"),
            _replace_marks_with_try_prefix(assemble_source(F.col("marked"))),
        ).alias("new_text"),
    )


def with_setting_cell(cell_texts: Column, setting_line: str = ANSI_OFF_LINE) -> Column:
    """Insert a single-line cell after the first element of an array of cell texts."""
    return F.array_insert(cell_texts, 2, f"{setting_line}\n")


def inject_setting_cell(
    notebooks: DataFrame, setting_line: str = ANSI_OFF_LINE
) -> DataFrame:
    """Insert ``setting_line`` as the second cell of each .py notebook, even if it already contains that line."""
    parsed = with_cells(notebooks.filter(has_extension(".py")))
    return parsed.select(
        "notebook_id",
        "file_path",
        (F.size("cells") + 1).alias("cell_count"),
        assemble_source(with_setting_cell(F.col("cells.text"), setting_line)).alias(
            "new_text"
        ),
    )
