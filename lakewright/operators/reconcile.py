"""Table reconciliation, either row by row or through a compact profile that can be stored as a baseline.

``by`` lists the columns that identify each table when one DataFrame holds several; omit it for a single table.
Rows are compared only where the digests from :mod:`lakewright.operators.digests` differ, so identical tables are
scanned once and none of their rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.arithmetic import exact_sum
from lakewright.functions.logic import named, make_struct
from lakewright.operators.digests import PrunedTables, prune_matching_buckets
from lakewright.operators.expectations import CheckFailed
from lakewright.plans.skew import repeat_rows

PROFILE_SCHEMA = "table_name string, row_count bigint, null_rates map<string, double>, checksum string"

# Pinned so that checksums do not depend on the session configuration.
CHECKSUM_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


def table_checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate that computes the MD5 of the exact sum of each JSON-serialized row's CRC-32.

    Row order does not matter; column names and column order do. Timestamps are hashed at millisecond precision.
    """
    return F.md5(
        exact_sum(
            F.crc32(F.to_json(F.struct(*map(named, columns)), CHECKSUM_JSON_OPTIONS))
        ).cast("string")
    )


def profile_table(
    df: DataFrame, by: Sequence[str] = (), with_checksum: bool = True
) -> DataFrame:
    """Compute ``row_count``, a per-column ``null_rates`` map and ``checksum`` in a single pass.

    The checksum dominates the cost. It is null when ``with_checksum`` is false.
    """
    columns = [column for column in df.columns if column not in by]
    null_rates = [
        F.try_divide(F.count("*") - F.count(named(column)), F.count("*"))
        for column in columns
    ]
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.map_from_arrays(F.lit(columns), F.array(*null_rates)).alias("null_rates"),
        (
            table_checksum(columns) if with_checksum else F.lit(None).cast("string")
        ).alias("checksum"),
    )


def require_same_schema(old: DataFrame, new: DataFrame) -> None:
    """Raise :class:`CheckFailed` unless both DataFrames have the same column names and types, in the same order."""
    if old.dtypes != new.dtypes:
        mismatched = sorted({name for name, _ in set(old.dtypes) ^ set(new.dtypes)})
        raise CheckFailed(
            f"The schemas differ in: {', '.join(mismatched) or 'column order'}",
            mismatched,
        )


def _prune_matching_rows(
    old: DataFrame, new: DataFrame, by: Sequence[str]
) -> PrunedTables:
    require_same_schema(old, new)
    return prune_matching_buckets(old, new, by)


def _count_occurrences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on each side. A single shuffle covers both diff directions."""
    combined = old.withColumn("_is_old", F.lit(True)).union(
        new.withColumn("_is_old", F.lit(False))
    )
    is_old = F.col("_is_old")
    return combined.groupBy(*map(named, old.columns)).agg(
        F.count_if(is_old).alias("_old"), F.count_if(~is_old).alias("_new")
    )


def symmetric_diff(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the multiset symmetric difference: one row per extra occurrence, tagged with the ``side`` that has it.

    The comparison is null-safe. A changed row appears twice, once in each version.
    """
    old, new, _ = _prune_matching_rows(old, new, by)
    count_diff = F.col("_old") - F.col("_new")
    side = F.when(count_diff > 0, "old").otherwise("new")
    diff_df = _count_occurrences(old, new).filter(count_diff != 0)
    return repeat_rows(
        diff_df.select("*", side.alias("side"), F.abs(count_diff).alias("_n")), "_n"
    ).drop("_old", "_new")


def missing_rows(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``old`` that are missing from ``new``, preserving duplicates (``EXCEPT ALL``)."""
    old, new, _ = _prune_matching_rows(old, new, by)
    diff_df = (
        _count_occurrences(old, new)
        .withColumn("_n", F.col("_old") - F.col("_new"))
        .drop("_old", "_new")
    )
    return repeat_rows(diff_df.filter(F.col("_n") > 0), "_n")


def count_missing(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a single row with the count of :func:`missing_rows`. Extra rows in ``new`` do not offset the count."""
    old, new, _ = _prune_matching_rows(old, new, ())
    missing_count = F.greatest(F.col("_old") - F.col("_new"), F.lit(0))
    return _count_occurrences(old, new).agg(
        F.coalesce(F.sum(missing_count), F.lit(0)).alias("missing")
    )


def table_parity(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return both row counts, the size of the :func:`symmetric_diff`, and whether the diff is empty."""
    old, new, matched = _prune_matching_rows(old, new, by)

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    counts = (
        _count_occurrences(old, new)
        .select(*by, "_old", "_new")
        .union(matched.select(*by, "_rows", "_rows"))
    )
    totals = counts.groupBy(*by).agg(
        sum_or_zero(F.col("_old")).alias("old_rows"),
        sum_or_zero(F.col("_new")).alias("new_rows"),
        sum_or_zero(F.abs(F.col("_old") - F.col("_new"))).alias("differing_rows"),
    )
    return totals.withColumn("passed", F.col("differing_rows") == 0)


def column_drift(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each column's removed and added values, including duplicates, and the change in its null count.

    This helps find the root cause of a diff without a primary key: a changed cast or time zone affects one
    column, while dropped or duplicated rows affect all columns equally.
    """
    old, new, matched = _prune_matching_rows(old, new, by)
    columns = [column for column in old.columns if column not in by]
    unchanged = matched.select(*by, F.explode(F.lit(columns)).alias("column_name"))
    cells = F.array(
        *(
            make_struct(column_name=column, value=named(column).cast("string"))
            for column in columns
        )
    )
    count_diff = F.coalesce(F.col("_new") - F.col("_old"), F.lit(0))
    return (
        _count_occurrences(
            old.select(*by, F.inline(cells)), new.select(*by, F.inline(cells))
        )
        .unionByName(unchanged, allowMissingColumns=True)
        .groupBy(*by, "column_name")
        .agg(
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("values_lost"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("values_gained"),
            F.sum(F.when(F.isnull("value"), count_diff).otherwise(0)).alias(
                "nulls_added"
            ),
        )
    )
