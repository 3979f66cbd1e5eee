"""Parallelism helpers that keep all cores busy when a job is more compute-intensive than its input size suggests."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.sizes import input_bytes

T = TypeVar("T")

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to saturate the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small to use them all. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if input_bytes(df) < num_cores * ROW_GROUP_BYTES
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
