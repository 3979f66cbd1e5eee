"""Line-by-line regex search over notebook cells.

Unicode-aware, case-insensitive regexes are slow, and most lines match none of them. Each pattern therefore declares
literal substrings (hints), one of which must occur in any match, and the regex runs only on text that contains one.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import any_of, let, make_struct
from lakewright.functions.text import strip, unicode_regex
from lakewright.notebooks.cells import MARKER, has_code, logical

SNIPPET_LENGTH = 160

# Unicode letters that match an ASCII letter case-insensitively but do not lowercase to it.
_LOOKALIKES, _THEIR_ASCII = "ſıİ", "sii"


@dataclass(frozen=True)
class Pattern:
    """A named regular expression with two optional prefilters that only affect performance.

    Every match must contain one of the lowercase ASCII ``hints`` and begin with a character in ``starts``.
    """

    name: str
    regex: str
    hints: Sequence[str] = ("",)
    starts: str = ""
    ignore_case: bool = True

    @cached_property
    def compiled(self) -> Column:
        """The regex as a literal column for Spark's regex functions."""
        guarded = (
            f"(?=[{re.escape(self.starts)}])(?:{self.regex})"
            if self.starts
            else self.regex
        )
        return F.lit(unicode_regex(guarded, self.ignore_case))

    def hinted_in(self, folded: Column) -> Column:
        """Check :func:`fold_case` output for any hint. This is a cheap prefilter with no false negatives."""
        return any_of(folded.contains(hint) for hint in self.hints)

    @cached_property
    def may_match(self) -> Column:
        """The :meth:`hinted_in` prefilter applied to a row from :func:`candidate_lines`."""
        return self.hinted_in(F.col("folded"))

    def matches(self, line_col: str = "line") -> Column:
        """Check whether the pattern matches the logical or physical line of a row from :func:`candidate_lines`."""
        return self.may_match & F.regexp_like(line_col, self.compiled)


def fold_case(text: Column) -> Column:
    """Case-fold text for hint matching."""
    has_lookalikes = any_of(text.contains(letter) for letter in _LOOKALIKES)
    return F.lower(
        F.when(has_lookalikes, F.translate(text, _LOOKALIKES, _THEIR_ASCII)).otherwise(
            text
        )
    )


def candidate_lines(cells: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Explode cells into one row per line that passes the prefilter of any pattern.

    Replaces ``text`` with ``line_index``, ``physical_line``, the logical ``line``, and ``folded``.
    """
    text = F.col("text")
    lines = F.arrays_zip(
        F.split(text, "\n").alias("physical_line"),
        F.split(fold_case(text), "\n").alias("folded"),
    )
    passthrough_cols = cells.drop("text").columns
    return (
        cells.select(
            *passthrough_cols, F.posexplode(lines).alias("line_index", "forms")
        )
        .select(*passthrough_cols, "line_index", "forms.*")
        .filter(any_of(pattern.may_match for pattern in patterns))
        .withColumn("line", logical("physical_line"))
    )


def code_lines(cells: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return the :func:`candidate_lines` that contain code."""
    language = F.col("cell_language")
    return candidate_lines(cells.filter(language != "md"), patterns).filter(
        has_code(F.col("line"), language)
    )


def snippet(line: Column | str = "line") -> Column:
    """Trim and truncate a line for display in a finding."""
    return F.substring(strip(line), 1, SNIPPET_LENGTH).alias("snippet")


def find_sites(cells: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return one row per match in the cells' code lines, searching for each pattern independently.

    Replaces ``text`` with ``line_index``, ``column_index`` (zero-based, in code points), the ``pattern`` name,
    ``matched_text`` and ``snippet``.
    """

    def search(pattern: Pattern) -> Column:
        return F.when(pattern.may_match, _mark_matches("line", pattern))

    passthrough_cols = [*cells.drop("text").columns, "line_index"]
    return (
        code_lines(cells, patterns)
        .select("*", F.inline(F.array(*map(search, patterns))))
        .filter(F.col("marked").contains(MARKER))
        .select(*passthrough_cols, "pattern", "marked", snippet())
        .select(
            *passthrough_cols,
            "pattern",
            F.inline(_extract_marked_matches(F.col("marked"))),
            "snippet",
        )
    )


def find_sites_in_cells(cells: Column, patterns: Sequence[Pattern]) -> Column:
    """Like :func:`find_sites`, but take an array of cells and return an array of matches in the same row."""

    def search_cell(cell: Column) -> Column:
        def search_line(line_forms: Column, line_index: Column) -> Column:
            folded = line_forms["folded"]
            sites = let(
                logical(line_forms["physical"]),
                lambda line: _line_sites(cell, line_index, line, folded, patterns),
            )
            return F.when(
                any_of(pattern.hinted_in(folded) for pattern in patterns), sites
            )

        physical = F.split(cell["text"], "\n")
        folded = F.split(fold_case(cell["text"]), "\n")
        lines = F.zip_with(
            physical,
            folded,
            lambda left, right: make_struct(physical=left, folded=right),
        )
        return F.flatten(F.array_compact(F.transform(lines, search_line)))

    return F.flatten(
        F.transform(
            F.filter(cells, lambda cell: cell["cell_language"] != "md"), search_cell
        )
    )


def filter_sites_by_pattern(sites: Column, patterns: Sequence[Pattern]) -> Column:
    """Filter the output of :func:`find_sites_in_cells` to the sites matched by any of the given patterns."""
    return F.filter(
        sites, lambda site: site["pattern"].isin([pattern.name for pattern in patterns])
    )


def _line_sites(
    cell: Column,
    line_index: Column,
    line: Column,
    folded: Column,
    patterns: Sequence[Pattern],
) -> Column:
    def has_match_in_code(result: Column) -> Column:
        return result["marked"].contains(MARKER) & has_code(line, cell["cell_language"])

    def to_sites(result: Column, excerpt: Column) -> Column:
        def to_site(match: Column) -> Column:
            location = {
                "cell_index": cell["cell_index"],
                "line_index": line_index,
                "column_index": match["column_index"],
            }
            return make_struct(
                **location,
                pattern=result["pattern"],
                matched_text=match["matched_text"],
                snippet=excerpt,
            )

        return F.transform(_extract_marked_matches(result["marked"]), to_site)

    results = F.filter(
        F.array(
            *(F.when(p.hinted_in(folded), _mark_matches(line, p)) for p in patterns)
        ),
        has_match_in_code,
    )
    return F.flatten(
        F.transform(
            results,
            lambda result: let(
                snippet(line), lambda excerpt: to_sites(result, excerpt)
            ),
        )
    )


def _mark_matches(line: Column | str, pattern: Pattern) -> Column:
    return make_struct(
        pattern=pattern.name,
        marked=F.regexp_replace(line, pattern.compiled, F.lit(f"{MARKER}$0{MARKER}")),
    )


def _extract_marked_matches(line: Column) -> Column:
    """Extract ``(column_index, matched_text)`` for each pair of markers, in time linear in the line length."""
    first_offset = F.array(F.instr(line, MARKER) - 1)
    all_offsets = F.array_compact(
        F.transform(F.split(line, ""), lambda char, i: F.when(char == MARKER, i))
    )

    def locate_matches(matches: Column) -> Column:
        def with_column_index(offsets: Column) -> Column:
            return F.transform(
                matches,
                lambda text, n: make_struct(
                    column_index=offsets[n * 2] - n * 2, matched_text=text
                ),
            )

        return let(
            F.when(F.size(matches) == 1, first_offset).otherwise(all_offsets),
            with_column_index,
        )

    return let(
        F.regexp_extract_all(line, F.lit(f"{MARKER}([^{MARKER}]*){MARKER}")),
        locate_matches,
    )
