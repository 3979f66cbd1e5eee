"""Preview notebook rewrites line by line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import any_of, make_struct
from lakewright.notebooks.ansi import EXPLICIT_CAST, with_try_casts
from lakewright.notebooks.mapping import LEGACY_CATALOG
from lakewright.notebooks.renaming import (
    table_name_patterns,
    rename_tables_in_text,
    with_new_names,
)
from lakewright.notebooks.search import candidate_lines


def build_change_log(
    notebooks: DataFrame, mapping: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Return the old and new text of each physical line that the cast rewrite or table renaming would change.

    Each rewrite is applied to the original line independently, so a line affected by both produces two rows.
    """
    patterns = [EXPLICIT_CAST, *table_name_patterns(legacy_catalog)]
    parsed = with_new_names(notebooks, mapping, legacy_catalog)
    cells = parsed.select(
        "notebook_id", "file_path", "new_names", "local_names", F.inline("cells")
    )
    matched_lines = candidate_lines(cells, patterns).filter(
        any_of(p.matches("physical_line") for p in patterns)
    )

    location_columns = ["notebook_id", "file_path", "cell_index", "line_index"]
    old_line = F.col("physical_line")
    lines = matched_lines.select(
        *location_columns, old_line, rename_tables_in_text(old_line, legacy_catalog)
    )
    rewrites = F.array(
        make_struct(
            reason="cast", old_line=old_line, new_line=with_try_casts(old_line)
        ),
        make_struct(reason="remap", old_line=old_line, new_line=F.col("new_text")),
    )
    return lines.select(*location_columns, F.inline(rewrites)).filter(
        F.col("new_line") != F.col("old_line")
    )
