"""Old-to-new table name mappings.

A mapping can be as large as its workload, so jobs take it as a DataFrame of
``(workload_id, old_name, in_default_database, new_name)``. Names are trimmed and the old name is lowercased. An entry
is valid if the old name has the form ``<legacy catalog>.db.table`` and the new name is not empty. Entries are
deduplicated by old name, keeping the last valid one.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.collections import deduplicate_by_key
from lakewright.functions.logic import let, make_struct
from lakewright.functions.text import strip, unicode_regex
from lakewright.sources.landing import scan_csv_with_header

# Default catalog that tables are migrated from. Any override must also be lowercase.
LEGACY_CATALOG = "hive_metastore"


def workload_mappings(
    workloads: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Extract each workload's ``name_mapping``, normalizing and deduplicating within the row to avoid a shuffle."""
    entries = F.transform(
        "name_mapping", lambda entry: _normalize_entry(entry, legacy_catalog)
    )
    return _entries_to_mapping(
        workloads.select(
            "workload_id",
            "default_database",
            F.inline(deduplicate_by_key(entries, "old_name")),
        )
    )


def read_mapping(
    spark: SparkSession,
    path: str,
    default_database: str | None = None,
    workload_id: int = 0,
    legacy_catalog: str = LEGACY_CATALOG,
) -> DataFrame:
    """Read one workload's mapping from CSV with a header and two columns: the old name and the new name."""
    row_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    entries = (
        scan_csv_with_header(spark, path, "old_name string, new_name string")
        .select(
            _normalize_entry(F.struct("old_name", "new_name"), legacy_catalog).alias(
                "entry"
            ),
            row_position.alias("position"),
        )
        .dropna(subset="entry")
        .groupBy("entry.old_name")
        .agg(F.max_by("entry.new_name", "position").alias("new_name"))
        .withColumn("workload_id", F.lit(workload_id).cast("bigint"))
        .withColumn("default_database", F.lit(default_database).cast("string"))
    )
    return _entries_to_mapping(entries)


def _normalize_entry(entry: Column, legacy_catalog: str) -> Column:
    """Return the entry with normalized names, or null if it is invalid."""
    legacy_name_pattern = unicode_regex(rf"\A{re.escape(legacy_catalog)}\.\w+\.\w+\z")
    normalized = make_struct(
        old_name=F.lower(strip(entry["old_name"])), new_name=strip(entry["new_name"])
    )
    return let(
        normalized,
        lambda names: F.when(
            names["old_name"].rlike(legacy_name_pattern) & (names["new_name"] != ""),
            names,
        ),
    )


def _entries_to_mapping(entries: DataFrame) -> DataFrame:
    in_default_database = F.substring_index("old_name", ".", 2).eqNullSafe(
        F.lower(strip(F.col("default_database")))
    )
    return entries.select(
        "workload_id",
        "old_name",
        in_default_database.alias("in_default_database"),
        "new_name",
    )
