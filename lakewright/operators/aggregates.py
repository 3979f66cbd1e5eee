"""Grouped statistics. All use partial aggregation before the shuffle, so skewed groups add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.arithmetic import exact_sum
from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import materialize_if_large

# The rank error of an approximate percentile is at most 1/PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 10_000


def group_totals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``total`` of an integer column per group, or 0 if all of the group's values are null."""
    return df.groupBy(*keys).agg(
        F.coalesce(exact_sum(value_col), F.lit(0)).cast("bigint").alias("total")
    )


def group_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``observations``, ``mean`` and the exact ``median`` of non-null values per group, ignoring null keys.

    Spark's ``median`` buffers an entire group in one task's memory. Instead, approximate percentiles first bound
    each group's median. Clamping values to those bounds leaves the median unchanged, and reduces the group to a
    small frequency table in which the middle ranks are looked up.
    """
    values = df.dropna(subset=list(keys)).select(
        *keys, F.col(value_col).cast("double").alias("value")
    )
    margin = 3 / PERCENTILE_ACCURACY
    median_bounds = F.percentile_approx(
        "value", [0.5 - margin, 0.5 + margin], PERCENTILE_ACCURACY
    )
    groups = values.groupBy(*keys).agg(
        F.count("value").alias("observations"),
        F.avg("value").alias("mean"),
        # Skip clamping for small groups, where the margin is less than one row.
        F.when(F.count("value") > PERCENTILE_ACCURACY, median_bounds).alias("bracket"),
    )

    clamped = F.least(F.greatest("value", F.col("bracket")[0]), F.col("bracket")[1])
    value_counts = (
        skew_join(
            values.groupBy(*keys, "value").count(),
            materialize_if_large(groups),
            keys,
            "inner",
            split_by="value",
        )
        .groupBy(
            *keys, "observations", F.when(F.isnotnull("value"), clamped).alias("value")
        )
        .agg(
            F.sum(F.nvl2("value", "count", F.lit(0))).alias("count"),
            F.max("mean").alias("mean"),
        )
        .withColumn(
            "up_to", F.sum("count").over(Window.partitionBy(*keys).orderBy("value"))
        )
    )
    midpoint = F.col("observations") / 2
    spans_midpoint = (F.col("up_to") >= midpoint) & (
        F.col("up_to") - F.col("count") <= midpoint
    )
    return value_counts.groupBy(*keys, "observations").agg(
        F.max("mean").alias("mean"),
        F.avg(F.when(spans_midpoint, F.col("value"))).alias("median"),
    )


def pandas_group_mean(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``mean`` of a column per group using the pandas API on Spark, ignoring null keys.

    Using the keys as the index avoids the extra pass needed to generate a default index.
    """
    psdf = df.select(*keys, value_col).pandas_api(index_col=list(keys))
    means = psdf.groupby([psdf.index.to_frame()[key] for key in keys]).mean()
    return means.to_spark(index_col=list(keys)).withColumnRenamed(value_col, "mean")


def pivot_mean(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    labels: Mapping[str, str],
) -> DataFrame:
    """Pivot means into one row per ``index_col`` value and one column per ``labels`` entry (pivot value to column name).

    Combinations with no values are null. Specifying the columns up front keeps this to a single aggregation.
    """
    means = (
        F.avg(F.when(F.col(pivot_col) == pivot_value, F.col(value_col))).alias(name)
        for pivot_value, name in labels.items()
    )
    return df.where(F.isnotnull(pivot_col)).groupBy(index_col).agg(*means)


def top_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` groups by ``mean``, with their rank in ``place``. Ties are broken by ascending key."""
    means = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("mean"))
    )
    top_k = means.orderBy(F.desc("mean"), *keys).limit(k)
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("mean"), *keys, "mean")))
    return (
        top_k.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("position", "group"))
        .select(
            (F.col("position") + 1).alias("place"),
            *(f"group.{name}" for name in (*keys, "mean")),
        )
    )
