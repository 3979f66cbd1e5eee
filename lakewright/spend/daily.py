"""Daily spend per user and workspace, updated incrementally from incoming billing files.

Records can arrive arbitrarily late and be redelivered any number of times, so no watermark can bound streaming
deduplication. The stream is therefore stateless. It stores each record once in a ledger table partitioned by date and
a hash bucket of the record ID. Each micro-batch reads only the affected partitions, overwrites their partial
aggregates, and recomputes the totals for the affected dates. Every step is idempotent, so replays are safe.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.datasets import SCHEMAS
from lakewright.functions.casts import to_data_type
from lakewright.functions.logic import any_of
from lakewright.sources.tables import (
    create_table,
    replace_partitions,
    scan_table,
    table_name,
)
from lakewright.spend.alerts import USER_WORKSPACE_KEYS, sum_amount
from lakewright.streaming.sinks import for_each_batch
from lakewright.streaming.sources import Intake, stream_parquet

LEDGER_TABLE = "usage_ledger"
PARTIAL_TABLE = "partial_spend"
DAILY_TABLE = "daily_spend"
DATE_COLUMN = "usage_date"
PARTITION_COLUMNS = (DATE_COLUMN, "bucket")
LEDGER_COLUMNS = ("record_id", *USER_WORKSPACE_KEYS, "list_cost", "units")
# Hash buckets per day. Stored partitions depend on this number, so it must not change for an existing database.
DEFAULT_BUCKETS = 8


def to_ledger_rows(
    usage_df: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Select the usage columns needed for daily totals and add the partition columns."""
    partition_columns = F.to_date("used_at").alias(DATE_COLUMN), F.pmod(
        F.hash("record_id"), num_buckets
    ).alias("bucket")
    return usage_df.select(*LEDGER_COLUMNS, *partition_columns)


def aggregate_partial_spend(ledger_df: DataFrame) -> DataFrame:
    """Deduplicate records and aggregate their count, cost and units by partition, user and workspace."""
    return _aggregate_spend(ledger_df.distinct(), PARTITION_COLUMNS, F.count("*"))


def daily_spend(partial_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_partial_spend` into daily totals."""
    return _aggregate_spend(partial_df, (DATE_COLUMN,), F.sum("records"))


def stream_daily_spend(
    spark: SparkSession,
    source_path: str,
    database: str,
    checkpoint_dir: str,
    num_buckets: int = DEFAULT_BUCKETS,
    intake: Intake = Intake(),
) -> DataFrame:
    """Ingest the Parquet usage files not processed by earlier runs and return the daily spend table."""
    read_schema = StructType(
        [
            field
            for field in to_data_type(SCHEMAS["usage_records"])
            if field.name in (*LEDGER_COLUMNS, "used_at")
        ]
    )
    stream_df = to_ledger_rows(
        stream_parquet(
            spark, source_path, read_schema, f"{checkpoint_dir}/usage_files", intake
        ),
        num_buckets,
    )
    daily_schema = daily_spend(aggregate_partial_spend(stream_df)).schema.toNullable()
    create_table(
        spark, database, LEDGER_TABLE, stream_df.schema.toNullable(), PARTITION_COLUMNS
    )
    create_table(
        spark,
        database,
        PARTIAL_TABLE,
        aggregate_partial_spend(stream_df).schema.toNullable(),
        PARTITION_COLUMNS,
    )
    create_table(spark, database, DAILY_TABLE, daily_schema, [DATE_COLUMN])

    def process_batch(batch_df: DataFrame) -> None:
        partitions = batch_df.select(*PARTITION_COLUMNS).distinct().collect()

        def read_affected_partitions(table: str) -> DataFrame:
            return scan_table(batch_df.sparkSession, database, table).filter(
                _build_partition_filter(partitions)
            )

        batch_df.subtract(read_affected_partitions(LEDGER_TABLE)).hint(
            "rebalance", *PARTITION_COLUMNS
        ).write.insertInto(table_name(database, LEDGER_TABLE))
        replace_partitions(
            aggregate_partial_spend(read_affected_partitions(LEDGER_TABLE)),
            database,
            PARTIAL_TABLE,
            PARTITION_COLUMNS,
        )
        partial_df = scan_table(batch_df.sparkSession, database, PARTIAL_TABLE).filter(
            F.col(DATE_COLUMN).isin({day for day, _ in partitions})
        )
        replace_partitions(
            daily_spend(partial_df), database, DAILY_TABLE, [DATE_COLUMN]
        )

    for_each_batch(stream_df, f"{checkpoint_dir}/{DAILY_TABLE}", process_batch)
    for table in (LEDGER_TABLE, PARTIAL_TABLE, DAILY_TABLE):
        spark.catalog.refreshTable(table_name(database, table))
    return scan_table(spark, database, DAILY_TABLE).select(*daily_schema.names)


def _aggregate_spend(
    df: DataFrame, group_by: tuple[str, ...], record_count: Column
) -> DataFrame:
    return df.groupBy(*group_by, *USER_WORKSPACE_KEYS).agg(
        record_count.alias("records"), sum_amount("list_cost"), sum_amount("units")
    )


def _build_partition_filter(partitions: list[Row]) -> Column:
    days_by_bucket = defaultdict(list)
    for day, bucket in partitions:
        days_by_bucket[bucket].append(day)
    return any_of(
        (F.col("bucket") == bucket) & F.col(DATE_COLUMN).isin(days)
        for bucket, days in days_by_bucket.items()
    )
