"""Checkpoint the steps of a long job to shared storage, so that losing an executor recomputes at most one step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.workspace import new_temp_path
from lakewright.sources.files import scan_parquet
from lakewright.sources.paths import resolve_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the intermediate tables written while computing the current result.
_intermediate_paths: ContextVar[list[str]] = ContextVar("steps")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and return a DataFrame that reads it.

    The step's shuffle files are never read again, so Spark is configured to delete them immediately. A job then needs
    only the disk space of its largest step rather than the total across all steps.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    _intermediate_paths.get([]).append(path)
    return scan_parquet(spark, path, df.schema)


def store_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute`` with :func:`store`, then delete the intermediate tables it stored."""
    token = _intermediate_paths.set(temp_paths := [])
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    result = store(df, label)
    for file_system, path in (
        resolve_path(df.sparkSession, temp_path) for temp_path in temp_paths
    ):
        file_system.delete(path, True)
    return result


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
