"""Tests for skew handling, parallelism and materialization to the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakewright.plans.parallelism import run_concurrently, repartition_if_small
from lakewright.plans.sizes import is_underestimated
from lakewright.plans.skew import (
    find_hot_keys,
    many_to_many_join,
    repeat_rows,
    skew_join,
)
from lakewright.plans.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_if_large,
    materialize_with_metrics,
    shared_folder,
)
from lakewright.sources.paths import exists
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, no_broadcast, how):
    lookup = make_df(
        spark,
        "key int, label string",
        [(7, "a"), (7, "b"), (1, "c"), (None, "d"), (-1, "e")],
    )
    salted = skew_join(facts, lookup, ["key"], how, split_by="id")
    assert "_salt" in get_physical_plan(salted)
    assert_rows(salted, collect_rows(facts.join(lookup, "key", how)))


def test_salted_join_balances_partitions(spark, facts, no_broadcast):
    lookup = facts.groupBy("key").count()
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert (
            largest_partition_fraction(
                facts.join(lookup, "key", "left").filter("count > 0 OR key IS NULL")
            )
            > 0.33
        )
        salted = skew_join(facts, lookup, ["key"], "left", split_by="id")
        assert (
            largest_partition_fraction(salted.filter("count > 0 OR key IS NULL")) < 0.12
        )


def test_many_to_many_join_splits_hot_keys_on_both_sides(spark, no_broadcast):
    left = spark.range(900).selectExpr(
        "id AS a", "IF(id < 300, -1, IF(id < 600, 700, id)) AS key"
    )
    right = spark.range(900).selectExpr(
        "id AS b", "IF(id < 300, -1, IF(id < 600, 800, id)) AS key"
    )
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined = many_to_many_join(left, right, ["key"])
        assert_rows(joined, collect_rows(left.join(right, "key")))
        assert largest_partition_fraction(joined) < 0.12


def test_small_lookup_is_broadcast_without_salting(spark, facts):
    plan = get_physical_plan(
        skew_join(facts, spark.range(9).toDF("key"), ["key"], "inner", split_by="id")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(("copies", "broadcast"), [(2, True), (20, False)])
def test_underestimated_lookup_is_counted_before_broadcast(
    spark, facts, copies, broadcast
):
    lookup = spark.range(50_000).selectExpr(
        f"explode(sequence(id * {copies}, (id + 1) * {copies} - 1)) AS key"
    )
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(skew_join(facts, lookup, ["key"], "left", split_by="id"))
    ) == broadcast


def test_find_hot_keys_returns_only_skewed_keys(facts):
    assert set(find_hot_keys(facts, F.coalesce("key", F.lit(-1)))) == {7, -1}
    assert find_hot_keys(facts, F.col("id")) == {}
    assert find_hot_keys(facts.limit(0), F.col("id")) == {}


def test_repeat_rows_distributes_copies_across_partitions(spark):
    with settings(spark, FIXED_PARTITIONS_CONF):
        repeated_df = repeat_rows(
            make_df(spark, "name string, n bigint", [("a", 1_000_001), (None, 2)]), "n"
        )
        assert_rows(repeated_df.groupBy("name").count(), [("a", 1_000_001), (None, 2)])
        assert largest_partition_fraction(repeated_df) < 0.12


def test_only_small_scans_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(repartition_if_small(spark.range(10), "id"))
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12), "id")
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialize(spark.range(0)).isEmpty()


def test_only_results_of_large_inputs_are_materialized(spark):
    small, large = (
        materialize_if_large(spark.range(size).agg(F.max("id").alias("n")))
        for size in (10, 10**7)
    )
    assert not small.inputFiles() and large.inputFiles()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_size_is_underestimated_for_large_array_columns(spark):
    arrays_df = materialize(
        spark.range(30_000).selectExpr(
            "xxhash64(id) AS key", "array_repeat(repeat('x', 99), 40) AS v"
        )
    )
    assert is_underestimated(arrays_df) and not is_underestimated(
        arrays_df.select("key")
    )


def test_checkpointer_deletes_previous_checkpoint_and_preserves_input(spark):
    input_df = materialize(spark.range(3))
    checkpointer = IterationCheckpointer()
    first, _ = checkpointer.advance(input_df)
    files = first.inputFiles()
    second, metrics = checkpointer.advance(first.filter("id > 0"), rows=F.count("*"))
    assert (input_df.count(), second.count(), metrics) == (3, 2, {"rows": 2})
    assert files and not any(exists(spark, file) for file in files)
