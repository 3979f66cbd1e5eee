"""Iterative graph algorithms on edge tables.

Each step is an aggregation and a skew-safe join, so no task ever holds all neighbours of a node. Each
iteration is checkpointed to the shared workspace, so executor loss recomputes at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.logic import make_struct
from lakewright.plans.sizes import is_small
from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import IterationCheckpointer, materialize_with_metrics

# Weights double along a cycle, so they are capped to prevent overflow. No real path reaches this length.
INFINITE_LENGTH = 2**61
# Edges are shortcut past nodes with an out-degree of up to MAX_BRANCHES. This can multiply the edge count, so once the
# graph exceeds MAX_GROWTH times its original size, only chains are shortcut until it shrinks again.
MAX_BRANCHES = 16
MAX_GROWTH = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(a, b)``. ``component`` is the smallest node in
    the component, and that node is itself omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge each component to a star in few iterations, even for long chains.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    checkpointer = IterationCheckpointer()
    current_edges, metrics = checkpointer.advance(
        oriented_edges.filter(F.col("high") != F.col("low")), moved=F.count("*")
    )
    while metrics["moved"]:
        current_edges = _large_star(current_edges)
        if not is_small(current_edges):
            current_edges, _ = checkpointer.advance(current_edges)
        current_edges, metrics = checkpointer.advance(
            _small_star(current_edges), moved=F.count_if("moved")
        )
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _with_smallest_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", join_key)
    )
    return skew_join(
        edges,
        min_neighbours,
        [join_key],
        "left",
        split_by="high" if join_key == "low" else "low",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's smallest neighbour, if it is smaller."""
    return _with_smallest_neighbour(edges, "low").select(
        "high",
        F.least("low", "smallest").alias("low"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of those neighbours."""
    is_rewired = F.col("low") != F.col("smallest")
    return (
        _with_smallest_neighbour(edges, "high")
        .select(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(node, length)`` for each source node of the directed edges ``(node, target, weight)``.

    ``length`` is the maximum total weight of any path from the node, or null if the node can reach a cycle.

    An edge with a null target represents a finished path. Each iteration finishes at least one layer of the graph.
    It also replaces edges to nodes of low out-degree with shortcuts to their successors, which halves the depth of
    chains and ladders. Finished nodes with no incoming edges are excluded from later iterations. If an iteration
    finishes no node, all remaining nodes can reach a cycle.
    """
    paths, metrics = materialize_with_metrics(
        edges.select("node", "target", F.col("weight").cast("bigint")),
        edges=F.count("target"),
    )
    edge_limit = MAX_GROWTH * metrics["edges"]
    finished_paths = []
    prev_node_count = None
    while True:
        extended = _extend_paths(
            paths, MAX_BRANCHES if metrics["edges"] <= edge_limit else 1
        )
        materialized, metrics = materialize_with_metrics(
            extended, edges=F.count("target"), nodes=F.count_if("was_unfinished")
        )
        paths = materialized.drop("was_unfinished")
        if not metrics["edges"] or metrics["nodes"] == prev_node_count:
            length = F.when(F.count("target") == 0, F.max("weight"))
            return (
                reduce(DataFrame.union, finished_paths, paths)
                .groupBy("node")
                .agg(length.alias("length"))
            )
        finished_paths.append(paths.filter(F.isnull("target")))
        prev_node_count = metrics["nodes"]


def _extend_paths(paths: DataFrame, max_branches: int) -> DataFrame:
    """Run one iteration of :func:`longest_paths`. ``was_unfinished`` flags one row per node that had outgoing edges."""
    weight = F.col("weight")
    out_degree = F.size("onward")
    is_edge = F.isnotnull("target")
    unfinished = paths.filter(is_edge)
    # Within a node, the finished path sorts first, then outgoing edges, then one null-weight row per incoming edge.
    # Only the first few rows are needed, and Spark applies the rank limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(weight.isNull(), "target")
    )
    adjacency = (
        paths.unionByName(
            unfinished.select(F.col("target").alias("node")), allowMissingColumns=True
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_branches + 2)
        .groupBy("node")
        .agg(
            F.max(F.when(~is_edge, weight)).alias("finished_weight"),
            F.collect_list(F.when(is_edge, F.struct("target", "weight"))).alias(
                "onward"
            ),
            F.bool_or(weight.isNull() | is_edge).alias("needed"),
        )
        .withColumnRenamed("node", "target")
    )

    finished_path = make_struct(
        target=None, weight=weight + F.coalesce("finished_weight", F.lit(0))
    )
    shortcuts = F.transform(
        "onward",
        lambda edge: make_struct(target=edge["target"], weight=weight + edge["weight"]),
    )
    next_edges = F.when(out_degree <= max_branches, shortcuts).otherwise(
        F.array(F.struct("target", "weight"))
    )
    retained_paths = adjacency.filter("needed").dropna(subset="finished_weight")
    return (
        skew_join(unfinished, adjacency, ["target"], "inner", split_by="node")
        .select("node", F.inline(F.concat(F.array(finished_path), next_edges)))
        .withColumn("was_unfinished", ~is_edge)
        .union(
            retained_paths.select(
                "target", F.lit(None), "finished_weight", F.lit(False)
            )
        )
        .groupBy("node", "target")
        .agg(
            F.least(F.max(weight), F.lit(INFINITE_LENGTH)).alias("weight"),
            F.max("was_unfinished").alias("was_unfinished"),
        )
    )
