"""Prune a table comparison to the rows that may differ, shuffling only digests.

Rows are assigned to buckets by hash. A bucket's digest is the sum of its rows' 128-bit fingerprints, so it is
order-independent, accounts for duplicates, and is partially aggregated before the shuffle. If a bucket has the same
count and digest in both tables, its rows are identical, with a collision probability of about 2^-100.

Mismatched buckets are recorded in a bitmap of bounded size, which filters both tables without a join. A matching bucket
that shares a bit with a mismatched one is a false positive: it passes, and the exact comparison finds no differences.
"""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lakewright.functions.collections import typed_literal
from lakewright.functions.logic import all_of, is_true, named
from lakewright.plans.sizes import input_bytes, is_small
from lakewright.plans.skew import find_hot_keys, salt_bucket_count
from lakewright.plans.workspace import materialize_with_metrics

# The bucket count scales with the input file size, so a task's digests stay small relative to the data it reads.
BYTES_PER_BUCKET = 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 64, 65_536
BITS_PER_MARK, MAX_BITMAP_BITS = 32, 2**23


class PrunedTables(NamedTuple):
    """Both tables with matching buckets removed, and one ``(*group_cols, _rows)`` row per removed bucket."""

    old: DataFrame
    new: DataFrame
    settled: DataFrame


def prune_matching_buckets(
    old: DataFrame, new: DataFrame, group_cols: Sequence[str] = ()
) -> PrunedTables:
    """Remove matching buckets from two tables with the same schema, preserving all differences between them.

    Each ``group_cols`` group is bucketed separately, so one that differs entirely does not prevent pruning the others.
    Both tables are scanned eagerly and again when the result is used, so they must be deterministic. Tables small enough
    to broadcast are not pruned, since comparing them directly is faster.
    """
    if is_small(old, new):
        return PrunedTables(
            old, new, old.select(*group_cols, F.lit(0).alias("_rows")).limit(0)
        )
    hash1, hash2 = (
        _fingerprint([named(name) for name in old.columns], old.schema, seed)
        for seed in (1, 2)
    )
    bucket = F.xxhash64(
        *group_cols, F.pmod(hash1, _bucket_count_for_group(old.union(new), group_cols))
    )
    old_hashes, new_hashes = (
        df.select(*group_cols, bucket, hash1, hash2, F.lit(sign))
        for df, sign in ((old, 1), (new, -1))
    )
    signed_hashes = old_hashes.union(new_hashes).toDF(
        *group_cols, "_bucket", "_first", "_second", "_sign"
    )
    sign = F.col("_sign")

    # Sum 32-bit halves to keep the sums exact. A sum that still overflows is null and is treated as a mismatch.
    hash_halves = (
        F.shiftright(name, shift).bitwiseAND(2**32 - 1)
        for name in ("_first", "_second")
        for shift in (0, 32)
    )
    is_match = is_true(
        all_of(F.try_sum(sign * term) == 0 for term in [F.lit(1), *hash_halves])
    )
    compared = signed_hashes.groupBy(*group_cols, "_bucket").agg(
        F.count_if(sign > 0).alias("_rows"), (~is_match).alias("_differs")
    )
    digests, metrics = materialize_with_metrics(
        compared, differing=F.count_if("_differs")
    )

    may_differ = _build_bucket_filter(digests.filter("_differs"), metrics["differing"])
    pruned_buckets = digests.filter(~may_differ(F.col("_bucket"))).select(
        *group_cols, "_rows"
    )
    return PrunedTables(
        old.filter(may_differ(bucket)), new.filter(may_differ(bucket)), pruned_buckets
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, shuffling only fingerprints and the rows whose fingerprint may not be unique.

    Candidate duplicates are compared exactly, so hash collisions never drop rows. The table is scanned eagerly and again
    when the result is used, so it must be deterministic.
    """
    if is_small(df):
        return df.distinct()
    fingerprint = _fingerprint([named(name) for name in df.columns], df.schema, 1)
    counts = df.select(fingerprint.alias("_bucket")).groupBy("_bucket").count()
    duplicate_hashes, metrics = materialize_with_metrics(
        counts.filter(F.col("count") > 1), fingerprints=F.count("*")
    )
    may_be_duplicate = _build_bucket_filter(duplicate_hashes, metrics["fingerprints"])(
        F.col("_bucket")
    )
    # The explode blocks predicate pushdown, which would recompute the row hash for every reference in the filters.
    hashed = df.withColumn("_bucket", F.explode(F.array(fingerprint)))
    return (
        hashed.filter(~may_be_duplicate)
        .union(hashed.filter(may_be_duplicate).distinct())
        .drop("_bucket")
    )


def _bucket_count_for_group(rows: DataFrame, group_cols: Sequence[str]) -> Column:
    """Give large groups a proportional share of the buckets and other groups one each. Scans only ``group_cols``."""
    num_buckets = min(
        max(input_bytes(rows) // BYTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS
    )
    if not group_cols:
        return F.lit(num_buckets)
    group_hash = F.xxhash64(*group_cols)
    return salt_bucket_count(group_hash, find_hot_keys(rows, group_hash, num_buckets))


def _fingerprint(values: Sequence[Column], schema: StructType, seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed),
        *chain(
            *(_hash_inputs(value, f.dataType, seed) for value, f in zip(values, schema))
        ),
    )


def _hash_inputs(value: Column, kind: DataType, seed: int) -> list[Column]:
    """Return the expressions to hash for a value. Spark's built-in hash ignores nulls and nested array boundaries."""
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _hash_inputs(F.map_entries(value), ArrayType(entry_type), seed)
    if isinstance(kind, ArrayType):
        content = F.transform(
            value,
            lambda item: F.xxhash64(
                F.lit(seed), *_hash_inputs(item, kind.elementType, seed)
            ),
        )
    elif isinstance(kind, StructType):
        content = _fingerprint([value[name] for name in kind.names], kind, seed)
    else:
        content = value
    return [value.isNull(), content]


def _build_bucket_filter(
    marked: DataFrame, num_marked: int
) -> Callable[[Column], Column]:
    """Build a bitmap membership test for the ``marked`` buckets, with no false negatives and few false positives."""
    if not num_marked:
        return lambda _: F.lit(False)
    num_words = min(num_marked * BITS_PER_MARK, MAX_BITMAP_BITS) // 64 + 1

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), num_words)

    words = dict(
        marked.groupBy(word_index(F.col("_bucket")))
        .agg(F.expr("bit_or(1L << int(_bucket & 63))"))
        .collect()
    )
    bitmap = typed_literal([words.get(i, 0) for i in range(num_words)], "array<bigint>")
    return (
        lambda bucket: F.bit_get(
            bitmap[word_index(bucket)], bucket.bitwiseAND(63).cast("int")
        )
        == 1
    )
