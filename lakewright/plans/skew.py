"""Joins and row expansion that keep partitions balanced when the data is skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The lookup tables here
are mostly aggregates on the join key, so their hot keys have to be salted.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import named
from lakewright.plans.parallelism import task_count
from lakewright.plans.sizes import (
    broadcast_limit,
    is_small,
    is_underestimated,
    estimated_size_bytes,
)

# Maximum number of keys salted per join. Any other key holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1024
# Salt bucket size as a fraction of the average rows per task, so that buckets spread evenly across tasks.
HOT_KEY_PARTITION_FRACTION = 0.5
# Sample fraction that is sufficient to detect frequent keys. It never affects results.
KEY_SAMPLE_FRACTION = 0.01
COPIES_PER_CHUNK = 10_000


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    split_by: str,
    key_source: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join where ``df`` may be skewed toward a few keys or null.

    ``lookup_df`` must have few rows per key, and ``split_by`` must name a column that varies within a hot key.

    A plain join is used if the lookup is safe to broadcast or the inputs are small. Otherwise one shuffle-free pass
    finds the hot keys. Their rows are salted across several tasks, and only their lookup rows are replicated.
    If ``df`` is expensive to compute, ``key_source`` builds a cheaper DataFrame for that pass.
    """
    if is_underestimated(lookup_df):
        lookup_df = lookup_df.hint("merge")
    elif estimated_size_bytes(lookup_df) <= broadcast_limit(
        df.sparkSession
    ) or is_small(df, lookup_df):
        return df.join(lookup_df, list(on), how)
    key = _key_hash(df, on)
    df, lookup_df, salt_columns = _salt_hot_keys(
        df,
        lookup_df,
        key,
        find_hot_keys(key_source() if key_source else df, key),
        [split_by],
    )
    return df.join(lookup_df, [*on, *salt_columns], how).drop(*salt_columns)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner equi-join of distinct rows, salting the hot keys on either or both sides."""
    if is_small(left, right):
        return left.join(right, list(on))
    key = _key_hash(left, on)
    left_columns = left.columns
    right_columns = right.columns
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    left, right, left_salt = _salt_hot_keys(
        left, right, key, left_hot_keys, left_columns, "_left_salt"
    )
    right, left, right_salt = _salt_hot_keys(
        right, left, key, right_hot_keys, right_columns, "_right_salt"
    )
    return merge_join(left, right, [*on, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have no hot keys. Neither is broadcast."""
    return left.join(right.hint("merge"), on, how)


def find_hot_keys(
    df: DataFrame, key: Column, num_partitions: int | None = None
) -> dict:
    """Map each ``key`` value that overflows one of ``num_partitions`` equal partitions to the number it needs.

    By default the partition size is derived from the task count.
    """
    sketch = F.call_function(
        "approx_top_k", key, F.lit(MAX_HOT_KEYS), F.lit(4 * MAX_HOT_KEYS)
    )
    row_count, top_keys = df.agg(F.count("*"), sketch).first()
    partition_size = max(
        row_count
        / (num_partitions or task_count(df.sparkSession) / HOT_KEY_PARTITION_FRACTION),
        1,
    )
    return {
        value: math.ceil(count / partition_size)
        for value, count in top_keys
        if count > partition_size
    }


def salt_bucket_count(key: Column, hot_keys: dict[int, int]) -> Column:
    """Return the number of salt buckets that :func:`find_hot_keys` assigned to a 64-bit ``key``, or 1 if not hot."""
    buckets_by_key = F.expr(
        f"map({', '.join(f'{value}L, {num_buckets}' for value, num_buckets in hot_keys.items())})"
    )
    return F.coalesce(buckets_by_key[key], F.lit(1)) if hot_keys else F.lit(1)


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key to a value that matches on both sides, even if their column types differ."""
    return F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in on))


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: Column,
    hot_keys: dict[int, int],
    split_by: Sequence[str],
    salt_column: str = "_salt",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt one side's hot keys and replicate the other's per bucket. Return both and the added join columns."""
    if not hot_keys:
        return skewed_df, replicated_df, []
    num_buckets = salt_bucket_count(key, hot_keys)
    return (
        skewed_df.withColumn(salt_column, F.pmod(F.hash(*split_by), num_buckets)),
        replicated_df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
        [salt_column],
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its value in ``count_column``, which must be positive, and drop that column.

    Copies are generated in bounded chunks distributed across all tasks, so a row may repeat billions of times.
    """
    chunk_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col(count_column) - 1, F.lit(COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("_first", F.explode(chunk_offsets))
    chunk_size = F.least(F.col(count_column) - F.col("_first"), F.lit(COPIES_PER_CHUNK))
    return (
        chunks.repartition(task_count(df.sparkSession), *map(named, chunks.columns))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_column, "_first", "_copy")
    )
