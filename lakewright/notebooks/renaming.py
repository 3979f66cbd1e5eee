"""Rename legacy tables in notebook sources.

For the old name ``<legacy catalog>.db.table``, three forms are replaced:

* *fully qualified*: the full name, matched case-insensitively;
* *two-part*: ``db.table`` directly enclosed in quotes (matched case-insensitively), or in table position;
* *unqualified*: ``table`` in table position, if ``db`` is the workload's default database and the name is not
  shadowed by a local definition in the notebook.

A name is in table position if it is lowercase and follows FROM, JOIN, INTO, UPDATE or TABLE on the same line. As a
result, later entries of a comma-separated FROM list and names built at runtime are missed, while Python's
``from table import x`` is matched.

Only the distinct spellings in each notebook are joined to the mapping. The few that match are aggregated into one
small map per notebook, and the text is rewritten within its row. The cost is therefore independent of the mapping size,
each text is shuffled at most once, and a new name is never renamed again.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.collections import deduplicate_by_key
from lakewright.functions.logic import let, make_struct
from lakewright.notebooks.cells import (
    MARKER,
    assemble_source,
    has_extension,
    with_cells,
)
from lakewright.notebooks.mapping import LEGACY_CATALOG
from lakewright.notebooks.references import local_names
from lakewright.notebooks.search import Pattern
from lakewright.plans.skew import KEY_SAMPLE_FRACTION, merge_join, skew_join

# SQL keywords that precede a table name.
TABLE_KEYWORDS = ("from", "join", "into", "update", "table")
# Name forms, keyed by the number of name parts.
NAME_FORMS = {3: "fully_qualified", 2: "two_part", 1: "unqualified"}


def table_name_patterns(legacy_catalog: str) -> tuple[Pattern, Pattern, Pattern]:
    """Return patterns for candidate table names. Group 1 captures the preceding text and group 2 the name.

    The patterns run over entire files, so each starts with its cheapest check and applies lookbehinds afterwards.
    """
    catalog = re.escape(legacy_catalog)
    keywords = "|".join(TABLE_KEYWORDS)
    last_letters = "".join(keyword[-1] for keyword in TABLE_KEYWORDS)
    after_keyword = rf"\h(?<=[{last_letters}].)(?<=(?<!\w)(?:{keywords}).)\h*+"
    return (
        Pattern(
            "positional",
            rf"({after_keyword})(\w++(?:\.\w++)?)(?![\w.])",
            TABLE_KEYWORDS,
        ),
        Pattern(
            "qualified",
            rf"()({catalog}(?<![\w.]{catalog})\.\w+\.\w+)",
            [legacy_catalog],
        ),
        Pattern("quoted", r"""(['"])(\w++\.\w++)(?=['"])""", ["'", '"']),
    )


def with_new_names(
    notebooks: DataFrame, mapping: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return readable notebooks with ``cells``, plus ``new_names`` and ``local_names`` for :func:`rename_tables_in_text`."""

    def extract_spellings(df: DataFrame) -> DataFrame:
        matches = (
            F.regexp_extract_all("text", pattern.compiled, 2)
            for pattern in table_name_patterns(legacy_catalog)
        )
        spellings = F.array_distinct(
            F.transform(F.concat(*matches), lambda name: F.lower(name))
        )
        texts = with_cells(df).withColumn("text", F.concat_ws("", "cells.text"))
        return texts.select(
            "notebook_id", "workload_id", F.explode(spellings).alias("spelling")
        )

    mapped = skew_join(
        extract_spellings(notebooks),
        _expand_name_variants(mapping),
        ["workload_id", "spelling"],
        "inner",
        split_by="notebook_id",
        key_source=lambda: extract_spellings(notebooks.sample(KEY_SAMPLE_FRACTION)),
    )
    entries = deduplicate_by_key(
        F.sort_array(F.collect_set(F.struct("spelling", "new_name"))), "spelling"
    )
    rename_maps = mapped.groupBy("notebook_id").agg(
        F.map_from_entries(entries).alias("new_names")
    )
    parsed = with_cells(merge_join(notebooks, rename_maps, "notebook_id", "left"))
    return parsed.withColumn(
        "local_names", F.when(F.isnotnull("new_names"), local_names(F.col("cells")))
    )


def rename_tables_in_text(text: Column, legacy_catalog: str = LEGACY_CATALOG) -> Column:
    """Generate ``new_text`` and one rename count per name form, for a text in a row from :func:`with_new_names`.

    The text is split before each candidate name, into segments of the form ``<pattern name> <name> <suffix>``.
    The first segment has an empty pattern name and an empty name.
    """
    marked = F.concat(F.lit("  "), text)
    for pattern in table_name_patterns(legacy_catalog):
        marked = F.regexp_replace(
            marked, pattern.compiled, F.lit(f"$1{MARKER}{pattern.name} $2 ")
        )

    def replace_name(fields: Column) -> Column:
        pattern_name, name, suffix = (fields[i] for i in range(3))
        lookup_key = F.when(pattern_name != "positional", F.lower(name)).when(
            ~F.array_contains("local_names", name), name
        )
        form = F.size(F.split(name, r"\."))
        return let(
            F.col("new_names")[lookup_key],
            lambda new: make_struct(
                text=F.concat(F.coalesce(new, name), suffix),
                form=F.when(new.isNotNull(), form),
            ),
        )

    def merge_segments(segments: Column) -> Column:
        def count_renames(num_parts: int) -> Column:
            return F.size(
                F.filter(segments["form"], lambda form: form == num_parts)
            ).cast("bigint")

        return make_struct(
            new_text=F.concat_ws("", segments["text"]),
            **{form: count_renames(n) for n, form in NAME_FORMS.items()},
        )

    rewritten = F.transform(
        F.split(marked, MARKER),
        lambda segment: let(F.split(segment, " ", limit=3), replace_name),
    )
    unchanged = F.array(make_struct(text=text, form=None))
    return F.inline(
        F.array(
            let(
                F.when(F.isnotnull("new_names"), rewritten).otherwise(unchanged),
                merge_segments,
            )
        )
    )


def rename_in_sources(
    notebooks: DataFrame, mapping: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return each readable notebook's ``cells``, exported ``old_text`` and :func:`rename_tables_in_text` output."""
    sources = with_new_names(notebooks, mapping, legacy_catalog)
    exported = sources.withColumn("old_text", assemble_source(F.col("cells.text")))
    return exported.select(
        "notebook_id",
        "file_path",
        "cells",
        "old_text",
        rename_tables_in_text(F.col("old_text"), legacy_catalog),
    )


def remap_table_refs(
    notebooks: DataFrame, mapping: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return each readable notebook's rename counts by name form, and the rewritten text for .py files."""
    new_text = F.when(has_extension(".py"), F.col("new_text"))
    sources = rename_in_sources(notebooks, mapping, legacy_catalog)
    return sources.select(
        "notebook_id", "file_path", *NAME_FORMS.values(), new_text.alias("new_text")
    )


def _expand_name_variants(mapping: DataFrame) -> DataFrame:
    """Expand each mapped table into one row per spelling valid in its workload, with the number of name ``parts``."""
    min_parts = F.when(F.col("in_default_database"), 1).otherwise(2)
    variants = mapping.withColumn("parts", F.explode(F.sequence(min_parts, F.lit(3))))
    return variants.selectExpr(
        "workload_id",
        "substring_index(old_name, '.', -parts) AS spelling",
        "parts",
        "new_name",
    )
