"""Parse source files into cells and lines.

The file extension determines the format:

* ``.sql``: the whole file is a single SQL cell.
* ``.ipynb``: the code cells of the JSON document, indexed by their position among cells of all types.
* anything else: an exported notebook with cells separated by ``# COMMAND ----------`` lines.

A *logical* line is a physical line without its ``# MAGIC`` prefix. A *code* line is a logical line outside
markdown that is not blank, a comment or a ``%`` magic command. Source text is *unreadable* if it is null or,
for ``.ipynb`` files, is not valid JSON with a list of cells.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.documents import parse_json_strictly
from lakewright.functions.logic import first_match, let, make_struct
from lakewright.functions.text import unicode_regex
from lakewright.operators.selection import with_non_null_column

# Export format markers. Checking the line start with a lookbehind after the literal makes the regex much faster.
CELL_SEPARATOR = "# COMMAND ----------"
MAGIC_PREFIX = r"# MAGIC(?<=^# MAGIC)(?: |$)"

# Cell text is normalized to LF line endings, so CR is safe to use as a sentinel for marking positions.
MARKER = "\r"

_JSON_NOTEBOOK_SCHEMA = (
    "struct<cells: array<struct<cell_type: string, source: variant>>>"
)


def has_extension(*extensions: str) -> Column:
    """Check whether ``file_path`` ends with one of the extensions, such as ``.py``, ignoring case."""
    return F.col("file_path").rlike(
        rf"(?i)\.({'|'.join(e.lstrip('.') for e in extensions)})\z"
    )


@cache
def parse_cells(text_column: str = "source_text") -> Column:
    """Parse source text into an array of ``(cell_index, cell_language, text)`` structs, or null if it is unreadable.

    Every line in a cell's ``text`` ends with LF, so a cell with no lines is the empty string.
    """
    return parse_cells_by_extension(F.col(text_column))


def parse_cells_by_extension(text: Column) -> Column:
    """Parse any text expression like :func:`parse_cells`, inferring the format from the row's ``file_path``."""
    sql_cells = F.array(
        make_struct(
            cell_index=0, cell_language="sql", text=_normalize_line_endings(text)
        )
    )
    format_cases = [
        (has_extension(".sql"), sql_cells),
        (has_extension(".ipynb"), _parse_json_cells(text)),
    ]
    return F.when(
        text.isNotNull(), first_match(format_cases, _parse_exported_cells(text))
    )


def is_readable(text_column: str = "source_text") -> Column:
    """Check whether :func:`parse_cells` returns a non-null result. Only JSON notebooks need parsing for this check."""
    return F.when(
        has_extension(".ipynb"), F.isnotnull(parse_cells(text_column))
    ).otherwise(F.isnotnull(text_column))


def with_cells(notebooks: DataFrame, text_column: str = "source_text") -> DataFrame:
    """Add a ``cells`` array column and filter out unreadable notebooks."""
    return with_non_null_column(notebooks, "cells", parse_cells(text_column))


def explode_cells(
    notebooks: DataFrame, *extra_columns: str, text_column: str = "source_text"
) -> DataFrame:
    """Return one ``(notebook_id, *extra_columns, cell_index, cell_language, text)`` row per cell."""
    return notebooks.select(
        "notebook_id", *extra_columns, F.inline(parse_cells(text_column))
    )


def find_unreadable_notebooks(
    notebooks: DataFrame, text_column: str = "source_text"
) -> DataFrame:
    """Return the notebooks that :func:`with_cells` filters out, with the reason in ``error``."""
    error_cases = [
        (
            F.isnull(text_column),
            F.coalesce(read_error(notebooks), F.lit("The file has no text")),
        ),
        (~is_readable(text_column), "The file is not a valid JSON notebook"),
    ]
    return with_non_null_column(notebooks, "error", first_match(error_cases)).select(
        "notebook_id", "file_path", "error"
    )


def read_error(notebooks: DataFrame) -> Column:
    """Return the read error for a file or directory in a source tree, or null for notebooks loaded from a table."""
    return (
        F.col("read_error")
        if "read_error" in notebooks.columns
        else F.lit(None).cast("string")
    )


def logical(text: Column | str) -> Column:
    """Strip the ``# MAGIC`` prefix from each line of ``text``."""
    return F.regexp_replace(text, unicode_regex(f"(?m){MAGIC_PREFIX}"), "")


def has_code(logical_text: Column, language: Column) -> Column:
    """Check whether ``logical_text`` contains at least one code line, given the cell's language."""
    sql_pattern, default_pattern = (
        unicode_regex(rf"(?m)^\h*+(?!%|{comment_prefix})\S")
        for comment_prefix in ("--", "#")
    )
    language_cases = [
        (language == "md", False),
        (language == "sql", logical_text.rlike(sql_pattern)),
    ]
    return first_match(language_cases, logical_text.rlike(default_pattern))


def is_executable(logical_text: Column, language: Column) -> Column:
    """Check whether a cell has code and no ``%md`` line. In an export, ``%md`` may follow the header comment."""
    is_markdown = logical_text.contains("%md") & logical_text.rlike(
        unicode_regex(r"(?m)^\h*+%md")
    )
    return has_code(logical_text, language) & ~is_markdown


def split_exported_source(text: Column) -> Column:
    """Split an exported file on its separator lines into an array of cell texts."""
    separator = unicode_regex(rf"(?m)^\h*+{CELL_SEPARATOR}\h*\n")
    return F.split(
        F.regexp_replace(_normalize_line_endings(text), separator, MARKER), MARKER
    )


def assemble_source(cell_texts: Column) -> Column:
    """Join an array of cell texts back into an exported file. An empty cell becomes a single blank line."""
    padded_texts = F.transform(
        cell_texts, lambda text: F.when(text == "", "\n").otherwise(text)
    )
    return F.array_join(padded_texts, f"{CELL_SEPARATOR}\n")


def split_cells(notebooks: DataFrame, text_column: str = "source_text") -> DataFrame:
    """Return one row per cell with its language, its physical and logical lines, and an ``executable`` flag."""
    cells = explode_cells(notebooks, text_column=text_column).withColumn(
        "logical", logical("text")
    )
    cells_with_lines = cells.withColumn("physical", F.split("text", "\n"))
    line_count = F.size("physical") - 1
    return cells_with_lines.select(
        "notebook_id",
        "cell_index",
        "cell_language",
        F.slice("physical", 1, line_count).alias("physical_lines"),
        F.slice(F.split("logical", "\n"), 1, line_count).alias("logical_lines"),
        is_executable(F.col("logical"), F.col("cell_language")).alias("executable"),
    )


def _normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF, and append LF if the last line is unterminated."""
    normalized = F.when(
        text.contains("\r"), F.regexp_replace(text, "\r\n?", "\n")
    ).otherwise(text)
    is_terminated = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.concat(normalized, F.when(is_terminated, "").otherwise("\n"))


def _parse_exported_cells(text: Column) -> Column:
    language_pattern = unicode_regex(rf"(?m)\A(?:{MAGIC_PREFIX}|\s)*+%(sql|md|scala|r)")

    def parse_cell(cell_text: Column, index: Column) -> Column:
        language = F.when(
            cell_text.rlike(language_pattern),
            F.regexp_extract(cell_text, language_pattern, 1),
        )
        return make_struct(
            cell_index=index, cell_language=language.otherwise("python"), text=cell_text
        )

    return F.transform(split_exported_source(text), parse_cell)


def _parse_json_cells(text: Column) -> Column:
    sql_magic_pattern = unicode_regex(r"\A[\h&&[^\r]]*%sql")

    def parse_cell(raw_cell: Column, index: Column) -> Column:
        def build_cell(source: Column) -> Column:
            language = F.when(source.rlike(sql_magic_pattern), "sql").otherwise(
                "python"
            )
            return make_struct(
                cell_index=index,
                cell_language=language,
                text=_normalize_line_endings(source),
            )

        return F.when(
            raw_cell["cell_type"] == "code",
            let(_parse_json_source(raw_cell["source"]), build_cell),
        )

    def extract_code_cells(document: Column) -> Column:
        return F.array_compact(F.transform(document["cells"], parse_cell))

    def null_if_any_text_missing(cells: Column) -> Column:
        return F.when(
            F.forall(cells["text"], lambda cell_text: cell_text.isNotNull()), cells
        )

    return let(
        let(parse_json_strictly(text, _JSON_NOTEBOOK_SCHEMA), extract_code_cells),
        null_if_any_text_missing,
    )


def _parse_json_source(source: Column) -> Column:
    """Convert a cell's source (a string or an array of strings) to one string. Return null for any other type."""
    joined_lines = F.array_join(source.try_cast("array<string>"), "")

    def convert_by_type(variant_type: Column) -> Column:
        is_array = variant_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
        return first_match(
            [
                (variant_type.isNull(), ""),
                (is_array, joined_lines),
                (variant_type == "STRING", source.cast("string")),
            ]
        )

    return let(F.schema_of_variant(source), convert_by_type)
