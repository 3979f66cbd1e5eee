"""Dependencies between workloads, derived from the tables they read and write.

A write from a newer runtime can make a table unreadable on older runtimes, so readers must be upgraded first.
Table names are compared in lower case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import make_struct
from lakewright.functions.versions import parse_version, version_number
from lakewright.operators.graphs import connected_components
from lakewright.plans.skew import many_to_many_join, merge_join, skew_join
from lakewright.plans.workspace import materialize_if_large


def _normalize_table_names(column: str) -> Column:
    names = F.transform(F.array_compact(column), lambda name: F.lower(name))
    return F.coalesce(F.array_distinct(names), F.array())


def get_table_usage(workloads: DataFrame) -> DataFrame:
    """Return one row per workload and table it uses, with ``reads`` and ``writes`` flags."""
    tables_read = _normalize_table_names("tables_read")
    tables_written = _normalize_table_names("tables_written")

    def to_usage_structs(tables: Column, reads: bool, writes: bool) -> Column:
        return F.transform(
            tables,
            lambda name: make_struct(table_name=name, reads=reads, writes=writes),
        )

    usage = F.concat(
        to_usage_structs(F.array_except(tables_read, tables_written), True, False),
        to_usage_structs(F.array_except(tables_written, tables_read), False, True),
        to_usage_structs(F.array_intersect(tables_read, tables_written), True, True),
    )
    return workloads.select("workload_id", F.inline(usage))


def find_impacted_readers(workloads: DataFrame) -> DataFrame:
    """For each writer and table, return the other workloads that read it on a runtime older than the writer's target.

    Writers are first joined to the few distinct reader versions of each table, and only the outdated versions are
    joined back to their readers. This avoids generating every writer-reader pair before filtering.
    """
    writes = workloads.select(
        F.col("workload_id").alias("writer_id"),
        parse_version(F.col("target_runtime")).alias("target_version"),
        F.explode(_normalize_table_names("tables_written")).alias("table_name"),
    )
    reads = workloads.select(
        F.col("workload_id").alias("reader_id"),
        parse_version(F.col("source_runtime")).alias("reader_version"),
        F.explode(_normalize_table_names("tables_read")).alias("table_name"),
    )
    join_keys = ["table_name", "reader_version"]
    is_outdated = version_number(F.col("reader_version")) < version_number(
        F.col("target_version")
    )
    candidates = skew_join(
        writes,
        reads.select(*join_keys).distinct(),
        ["table_name"],
        "inner",
        split_by="writer_id",
    )
    return (
        many_to_many_join(
            reads, materialize_if_large(candidates.filter(is_outdated)), join_keys
        )
        .filter(F.col("reader_id") != F.col("writer_id"))
        .select(
            "writer_id", "table_name", "reader_id", "reader_version", "target_version"
        )
    )


def assign_cutover_groups(workloads: DataFrame) -> DataFrame:
    """Group workloads that are connected through written tables, and return each one's group ID and group size.

    Each workload that uses a table gets an edge only to that table's writer with the lowest ID. This gives the same
    connected components as linking every pair.
    """
    usage = get_table_usage(workloads)
    first_writers = (
        usage.filter("writes")
        .groupBy("table_name")
        .agg(F.min("workload_id").alias("b"))
    )
    edges = skew_join(
        usage, first_writers, ["table_name"], "inner", split_by="workload_id"
    )
    non_roots = connected_components(edges.withColumnRenamed("workload_id", "a")).toDF(
        "workload_id", "group_id"
    )

    members = merge_join(
        workloads.select("workload_id"), non_roots, "workload_id", "left"
    )
    members = members.withColumn("group_id", F.coalesce("group_id", "workload_id"))
    counts = non_roots.groupBy("group_id").count()
    with_counts = skew_join(
        members,
        counts,
        ["group_id"],
        "left",
        split_by="workload_id",
        key_source=lambda: non_roots,
    )
    return with_counts.select(
        "workload_id",
        "group_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
    )
