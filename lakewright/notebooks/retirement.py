"""Remove the temporary flag that disables ANSI mode from notebooks that need no manual fix first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, let, make_struct
from lakewright.functions.text import unicode_regex
from lakewright.notebooks.ansi import (
    ANSI_OFF,
    ANSI_PATTERNS,
    EXPLICIT_CAST,
    with_try_casts,
)
from lakewright.notebooks.cells import assemble_source, has_extension, with_cells
from lakewright.notebooks.search import (
    Pattern,
    fold_case,
    find_sites_in_cells,
    filter_sites_by_pattern,
)
from lakewright.operators.selection import with_non_null_column

# A Python or SQL line that only disables ANSI mode. Indented lines are excluded, as removing one could empty its block.
_FLAG_STATEMENT_REGEX = (
    r"""(?:\w+\.conf\.set\(['"]spark\.sql\.ansi\.enabled['"],\h*['"]?false['"]?\)"""
    r"|set\h+spark\.sql\.ansi\.enabled\h*=\h*false;?)\h*"
)
PLAIN_ANSI_OFF = Pattern(
    "PLAIN_ANSI_OFF", rf"\A{_FLAG_STATEMENT_REGEX}\z", ANSI_OFF.hints
)
_PHYSICAL_FLAG_LINE = unicode_regex(
    rf"(?m)^(?-i:# MAGIC )?{_FLAG_STATEMENT_REGEX}(?:\n|\z)", ignore_case=True
)


def plan_flag_retirement(notebooks: DataFrame) -> DataFrame:
    """Return the site counts, ``action`` and new text (.py files only) of each notebook whose code disables ANSI mode.

    The action is 'keep' if there is a non-cast site, or a flag line that does more than set the flag; these are listed
    in ``by_hand``. Otherwise it is 'rewrite' if casts must first be changed to return null on error, and 'drop' if not.
    ``changes`` lists every line that was removed or modified in ``new_text``.
    """
    may_have_flag = F.exists(
        "cells.text", lambda text: ANSI_OFF.hinted_in(fold_case(text))
    )
    all_sites = F.when(
        may_have_flag,
        find_sites_in_cells(F.col("cells"), (*ANSI_PATTERNS, ANSI_OFF, PLAIN_ANSI_OFF)),
    )
    sites_if_flagged = let(
        all_sites,
        lambda sites: F.when(F.array_contains(sites["pattern"], ANSI_OFF.name), sites),
    )
    patterns_by_category = {
        "flags": [ANSI_OFF],
        "plain": [PLAIN_ANSI_OFF],
        "casts": [EXPLICIT_CAST],
        "manual": [
            pattern for pattern in ANSI_PATTERNS if pattern is not EXPLICIT_CAST
        ],
    }
    categorized = with_non_null_column(
        with_cells(notebooks), "sites", sites_if_flagged
    ).withColumns(
        {
            name: filter_sites_by_pattern(F.col("sites"), patterns)
            for name, patterns in patterns_by_category.items()
        }
    )

    def to_findings(sites_col: str, construct: str | None = None) -> Column:
        def to_finding(site: Column) -> Column:
            location = {
                name: site[name]
                for name in ("cell_index", "line_index", "column_index")
            }
            return make_struct(
                **location,
                construct=construct or site["pattern"],
                snippet=site["snippet"],
            )

        return F.transform(sites_col, to_finding)

    non_removable_flags = F.array_except(
        to_findings("flags", ANSI_OFF.name), to_findings("plain", ANSI_OFF.name)
    )
    action = F.col("action")
    is_rewritten = (F.col("action") != "keep") & has_extension(".py")
    return (
        categorized.withColumn(
            "by_hand",
            F.sort_array(F.concat(to_findings("manual"), non_removable_flags)),
        )
        .withColumn(
            "action",
            first_match(
                [(F.size("by_hand") > 0, "keep"), (F.size("casts") > 0, "rewrite")],
                "drop",
            ),
        )
        .select(
            "notebook_id",
            "file_path",
            F.size("flags").cast("bigint").alias("flag_lines"),
            F.size("casts").cast("bigint").alias("cast_sites"),
            F.size("manual").cast("bigint").alias("manual_sites"),
            action,
            F.when(
                is_rewritten,
                assemble_source(F.transform("cells", _retire_flag_in_cell)),
            ).alias("new_text"),
            F.when(is_rewritten, F.flatten(F.transform("cells", _line_changes))).alias(
                "changes"
            ),
            "by_hand",
        )
    )


def _retire_flag_in_text(text: Column, language: Column) -> Column:
    without_flag = F.when(language == "md", text).otherwise(
        F.regexp_replace(text, _PHYSICAL_FLAG_LINE, "")
    )
    return let(
        without_flag,
        lambda source: F.when(
            F.col("action") == "rewrite", with_try_casts(source)
        ).otherwise(source),
    )


def _retire_flag_in_cell(cell: Column) -> Column:
    return _retire_flag_in_text(cell["text"], cell["cell_language"])


def _line_changes(cell: Column) -> Column:
    """Return the changed lines of a cell. ``new_line`` is null for a removed line."""

    def diff_line(line: Column, line_index: Column) -> Column:
        new_line = F.nullif(
            _retire_flag_in_text(line, cell["cell_language"]), F.lit("")
        )
        return make_struct(
            cell_index=cell["cell_index"],
            line_index=line_index,
            old_line=line,
            new_line=new_line,
        )

    line_diffs = F.transform(F.split(cell["text"], "\n"), diff_line)
    return F.filter(
        line_diffs,
        lambda diff: diff["old_line"] != F.coalesce(diff["new_line"], F.lit("")),
    )
