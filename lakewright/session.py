"""SparkSession helpers for running jobs outside a notebook and for steps that need their own configuration."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Local mode does not retry tasks by default, so a single lost Python worker would fail the job.
TASK_ATTEMPTS = 2


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests. On a cluster, provide your own session."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A streaming query runs in a cloned session. An isolated clone starts its own Python workers, which outlive it.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores},{TASK_ATTEMPTS}]").appName(
        "lakewright"
    )
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the active session, falling back to the one configured by ``spark-submit`` and then to a local one."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        SparkSession.builder.getOrCreate()
        if is_spark_submit or SparkSession.getActiveSession()
        else create_local_session()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the tables and configuration of ``spark``, applying ``settings`` only to the clone."""
    new_session = spark.newSession()
    runtime_overrides = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in {**runtime_overrides, **settings}.items():
        new_session.conf.set(key, value)
    new_session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return new_session
