"""Assign workloads to upgrade waves so that readers are upgraded before writers.

A workload depends on every other workload that reads a table it writes. For most tables, these writer-reader pairs
are enumerated with a join. A high-fanout table, such as a shared log, would produce too many pairs, so it is modeled
as a graph node instead and its readers are counted without joining them to its writers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import is_true
from lakewright.operators.graphs import longest_paths
from lakewright.plans.skew import many_to_many_join, merge_join, skew_join
from lakewright.plans.workspace import (
    materialize,
    materialize_if_large,
    materialize_with_metrics,
)
from lakewright.upgrade.dependencies import get_table_usage

# Tables with more writers than this are treated as high-fanout. This affects performance only, never the result.
HIGH_FANOUT_THRESHOLD = 16


def assign_upgrade_waves(
    workloads: DataFrame, fanout_threshold: int = HIGH_FANOUT_THRESHOLD
) -> DataFrame:
    """Assign each workload to the wave after the latest wave of the other workloads that read its output tables.

    The wave is null for a workload that is part of a dependency cycle or transitively depends on one.
    """
    is_high_fanout = F.col("writers") > fanout_threshold
    shared_usage, metrics = materialize_with_metrics(
        _get_shared_table_usage(workloads), crowded=F.count_if(is_high_fanout)
    )

    dependencies = materialize_if_large(
        _get_direct_dependencies(shared_usage.filter(~is_high_fanout))
    )
    edges = dependencies.select(
        _to_node_id("workload_id"), _to_node_id("reader_id"), F.lit(1)
    ).toDF("node", "target", "weight")
    reader_counts = dependencies.groupBy("workload_id").count()
    if metrics["crowded"]:
        edges = edges.unionByName(
            _build_high_fanout_edges(shared_usage.filter(is_high_fanout))
        )
        reader_counts = _count_distinct_readers(
            dependencies, shared_usage.filter(is_high_fanout)
        )

    waves = longest_paths(edges).select(
        F.col("node").try_cast("bigint").alias("workload_id"), "length"
    )
    direct_readers = F.coalesce("count", F.lit(0))
    return (
        workloads.select("workload_id")
        .transform(merge_join, reader_counts, "workload_id", "left")
        .transform(merge_join, waves, "workload_id", "left")
        .select(
            "workload_id",
            direct_readers.alias("direct_readers"),
            F.when(direct_readers == 0, 0)
            .otherwise(F.col("length"))
            .cast("int")
            .alias("wave"),
        )
        .withColumn("blocked_by_cycle", F.isnull("wave"))
    )


def _get_shared_table_usage(workloads: DataFrame) -> DataFrame:
    """Return usage rows for tables that are both read and written, with per-table ``readers`` and ``writers`` counts.

    ``insider`` is the lowest ID among the workloads that both read and write the table, or null if there are none.
    """
    usage = get_table_usage(workloads)
    table_stats = usage.groupBy("table_name").agg(
        F.count_if("reads").alias("readers"),
        F.count_if("writes").alias("writers"),
        F.min(F.when(F.col("reads") & F.col("writes"), F.col("workload_id"))).alias(
            "insider"
        ),
    )
    shared_tables = table_stats.filter((F.col("readers") > 0) & (F.col("writers") > 0))
    return skew_join(
        usage, shared_tables, ["table_name"], "inner", split_by="workload_id"
    )


def _to_node_id(id_column: str) -> Column:
    """Cast a workload ID to a string so that workloads and tables can share a node ID column."""
    return F.col(id_column).cast("string")


def _get_direct_dependencies(usage: DataFrame) -> DataFrame:
    """Return distinct ``(workload_id, reader_id)`` pairs for low-fanout tables, where pairs per read are bounded."""
    reads = usage.filter("reads").select(
        "table_name", F.col("workload_id").alias("reader_id")
    )
    writes = usage.filter("writes").select("table_name", "workload_id")
    dependencies = skew_join(
        reads, writes, ["table_name"], "inner", split_by="reader_id"
    )
    return (
        dependencies.filter(F.col("workload_id") != F.col("reader_id"))
        .select("workload_id", "reader_id")
        .distinct()
    )


def _build_high_fanout_edges(usage: DataFrame) -> DataFrame:
    """Build writer-to-table and table-to-reader dependency edges for high-fanout tables.

    A workload that both reads and writes a table must not depend on itself, so the first such workload (``insider``)
    gets no edge from the table and the other writers depend on it directly. A second such workload forms a real
    cycle with the first.
    """
    workload_node = _to_node_id("workload_id")
    table_node = F.concat(F.lit("table "), "table_name")
    is_first_reader_writer = F.col("workload_id").eqNullSafe(F.col("insider"))
    edges = [
        usage.filter("writes").select(workload_node, table_node, F.lit(0)),
        usage.filter(F.col("reads") & ~is_first_reader_writer).select(
            table_node, workload_node, F.lit(1)
        ),
        usage.filter(F.col("writes") & ~is_first_reader_writer)
        .dropna(subset="insider")
        .select(workload_node, _to_node_id("insider"), F.lit(1)),
    ]
    return reduce(DataFrame.union, edges).toDF("node", "target", "weight")


def _count_distinct_readers(
    dependencies: DataFrame, high_fanout_usage: DataFrame
) -> DataFrame:
    """Return the exact ``count`` of distinct other readers per writer, including its low-fanout ``dependencies``.

    Writers are grouped by the set of high-fanout tables they write, and each table's readers are encoded as bitmaps
    over surrogate IDs. A group's readers are the union of a few bitmaps, with one row per table per 32,768 readers.
    """

    def collect_tables(access_column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(access_column), F.col("table_name")))
        )

    grouped = high_fanout_usage.groupBy("workload_id").agg(
        collect_tables("writes").alias("written"), collect_tables("reads").alias("read")
    )
    workload_tables = materialize(
        grouped.withColumn("number", F.monotonically_increasing_id() + 1)
    )
    readers = workload_tables.select(F.col("workload_id").alias("reader_id"), "read")
    bitmaps = (
        workload_tables.select("number", F.explode("read").alias("table_name"))
        .groupBy("table_name", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"))
    )
    writer_groups = (
        workload_tables.select("written")
        .distinct()
        .withColumn("table_name", F.explode("written"))
    )
    group_reader_counts = (
        many_to_many_join(writer_groups, bitmaps, ["table_name"])
        .groupBy("written", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("count"))
        .groupBy("written")
        .agg(F.sum("count").alias("count"))
    )

    has_high_fanout_overlap = is_true(F.arrays_overlap("read", "written"))
    dependencies = skew_join(
        dependencies,
        workload_tables.select("workload_id", "written"),
        ["workload_id"],
        "left",
        split_by="reader_id",
    )
    dependencies = skew_join(
        dependencies, readers, ["reader_id"], "left", split_by="workload_id"
    )
    partial_counts = [
        skew_join(
            workload_tables,
            group_reader_counts,
            ["written"],
            "inner",
            split_by="workload_id",
        ).select("workload_id", "count"),
        workload_tables.filter(has_high_fanout_overlap).select(
            "workload_id", F.lit(-1)
        ),
        dependencies.filter(~has_high_fanout_overlap).select("workload_id", F.lit(1)),
    ]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("workload_id")
        .agg(F.sum("count").alias("count"))
    )
