"""Streaming writers. Each processes all available data and then stops; rerun it to ingest new data."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewright.sources.layouts import Layout, LayoutError
from lakewright.sources.paths import exists
from lakewright.sources.tables import (
    TableInUse,
    create_database,
    create_table,
    resolve_layout,
    overwrite_table,
    table_exists,
    table_name,
)

POLL_SECONDS = 1


def _make_available_now_writer(
    stream_df: DataFrame, checkpoint: str
) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )


def _await_and_sum_metrics(query: StreamingQuery) -> dict[str, int]:
    """Wait for the query and sum its observed metrics. Polls because ``recentProgress`` evicts old batches."""
    metrics_by_batch, terminated = {}, False
    try:
        while not terminated:
            terminated = query.awaitTermination(POLL_SECONDS)
            metrics_by_batch |= {
                p.batchId: p.observedMetrics
                for p in query.recentProgress
                if p.observedMetrics
            }
    finally:
        query.stop()
    totals = Counter()
    for metrics in metrics_by_batch.values():
        for counts in metrics.values():
            totals.update(counts.asDict())
    return dict(totals)


def stream_append(
    stream_df: DataFrame,
    database: str,
    table: str,
    checkpoint: str,
    fmt: Layout | str | None = None,
) -> dict[str, int]:
    """Append a stream to a table with exactly-once semantics and return the totals of its observed metrics.

    The table is tied to its checkpoint. A new checkpoint is rejected if the table already has files, because Spark
    would hide batch-loaded rows, or mistake the new micro-batches for those of an earlier stream and skip them.

    The write uses the table's partitioning; see :func:`~lakewright.sources.tables.resolve_layout`. Streaming writes
    do not support bucketing, so a bucketed layout raises ``LayoutError``.
    """
    spark = stream_df.sparkSession
    name = table_name(database, table)
    create_database(spark, database)
    is_first_run = not exists(spark, f"{checkpoint}/offsets")
    if (
        is_first_run
        and table_exists(spark, database, table)
        and spark.table(name).inputFiles()
    ):
        raise TableInUse(
            f"{database}.{table} was not written from the checkpoint {checkpoint}"
        )
    if (layout := resolve_layout(spark, database, table, fmt)).buckets:
        raise LayoutError(f"A stream cannot write the buckets of {database}.{table}")
    writer = _make_available_now_writer(stream_df, checkpoint).options(**layout.options)
    metrics = _await_and_sum_metrics(
        writer.toTable(name, layout.fmt, partitionBy=list(layout.partition_by) or None)
    )
    spark.catalog.refreshTable(name)
    return metrics


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent because failed batches are replayed."""
    writer = _make_available_now_writer(stream_df, checkpoint).outputMode(mode)
    _await_and_sum_metrics(
        writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
    )


def refresh_summary(
    aggregate_df: DataFrame, database: str, table: str, checkpoint: str
) -> None:
    """Sync a table with a low-cardinality streaming aggregation whose state is stored in the checkpoint."""
    spark = aggregate_df.sparkSession
    for_each_batch(
        aggregate_df,
        checkpoint,
        lambda totals_df: overwrite_table(totals_df, database, table),
        "complete",
    )
    # No micro-batch runs until the first rows arrive, so create an empty summary table if needed.
    create_table(spark, database, table, aggregate_df.schema.toNullable())
    spark.catalog.refreshTable(table_name(database, table))
