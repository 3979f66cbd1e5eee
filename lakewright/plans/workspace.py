"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakewright.plans.sizes import is_small
from lakewright.sources.files import store_parquet
from lakewright.sources.paths import qualify_path, resolve_path
from lakewright.sources.tables import create_database

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lakewright-")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return qualify_path(spark, f"{shared_folder(spark)}/{label}-{uuid4().hex}")


def create_temp_database(spark: SparkSession, label: str) -> str:
    """Create an empty database located in the shared folder and return its name."""
    database = f"{label}_{uuid4().hex}"
    create_database(spark, database, location=new_temp_path(spark, label))
    return database


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that it is computed only once.

    The result has no lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return store_parquet(df, new_temp_path(df.sparkSession, "snapshot"))


def materialize_if_large(df: DataFrame) -> DataFrame:
    """:func:`materialize` a result that is reused or may be small enough to broadcast.

    A result derived from small inputs is returned unchanged, since recomputing it is cheaper than storing it.
    """
    return df if is_small(df) else materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``df`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm to the shared folder, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._made: str | None = None

    def advance(
        self, state: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``state`` like :func:`materialize_with_metrics`, then delete the previous checkpoint."""
        spark = state.sparkSession
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        checkpoint_path = new_temp_path(spark, "generation")
        checkpoint_df = store_parquet(
            state.observe(observation, *metric_columns) if metric_columns else state,
            checkpoint_path,
        )
        if self._made:
            file_system, previous_path = resolve_path(spark, self._made)
            file_system.delete(previous_path, True)
        self._made = checkpoint_path
        return checkpoint_df, observation.get if metric_columns else {}
