"""Table profiling. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import all_of, named

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass and return one row per struct. The structs must share a schema."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's total, null and non-null counts and its null rate (null for an empty table)."""
    counts = _aggregate_per_column(df, columns or df.columns, "filled", F.count)
    null_count = F.col("row_count") - F.col("filled")
    return counts.select(
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        F.col("filled").alias("filled_count"),
        F.try_divide(null_count, "row_count").alias("null_rate"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count of distinct non-null values, along with the table's row count."""
    return _aggregate_per_column(df, columns, "distinct_count", F.count_distinct)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    alias: str,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Apply ``agg_fn`` to each column and return one ``(column_name, <alias>, row_count)`` row per column."""
    metrics = F.map_from_arrays(
        F.lit(list(columns)), F.array(*(agg_fn(named(column)) for column in columns))
    )
    totals = df.agg(metrics.alias("measures"), F.count("*").alias("row_count"))
    return totals.select(F.explode("measures").alias("column_name", alias), "row_count")


def estimated_distinct(*columns: str) -> Column:
    """Return an aggregate that estimates the number of distinct null-free tuples with a fixed-size HLL sketch."""
    key_hash = F.when(
        all_of(F.isnotnull(column) for column in columns), F.xxhash64(*columns)
    )
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, SKETCH_BITS))


def value_range(
    column: str, min_alias: str = "lowest", max_alias: str = "highest"
) -> list[Column]:
    """Return the min and max aggregates of a column under the given aliases."""
    return [F.min(column).alias(min_alias), F.max(column).alias(max_alias)]
