"""Jobs that load the raw and summary flight tables.

``source`` is a CSV file, directory or glob pattern. The database is created if it does not exist.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakewright.flights.records import (
    read_flight_files,
    stream_flight_files,
    to_raw_rows,
)
from lakewright.flights.reports import delay_summary
from lakewright.session import clone_session
from lakewright.sources.tables import (
    append_evolving,
    append_table,
    overwrite_table,
    scan_table,
    table_name,
)
from lakewright.streaming.sinks import refresh_summary, stream_append
from lakewright.streaming.sources import (
    Intake,
    audit_ledger,
    require_ledger,
    stream_table,
)

RAW_TABLE = "flights_raw"
SUMMARY_TABLE = "flights_summary"
LEDGER_DIR = "flight_ledger"
# Streaming keeps one state store per shuffle partition, and the low-cardinality (carrier, year) key needs only a few.
SUMMARY_PARTITIONS = 4

log = logging.getLogger(__name__)


class StreamLoadResult(NamedTuple):
    """The raw table after a streaming run, and the number of rows each admission rule dropped in that run."""

    raw: DataFrame
    dropped: dict[str, int]


def append_flights(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Append flights from ``source`` to the raw table and return it. Not idempotent: a rerun appends duplicates."""
    return append_table(
        to_raw_rows(read_flight_files(spark, source)), database, RAW_TABLE
    )


def reload_flights(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Overwrite the raw table with flights from ``source`` and return it."""
    return overwrite_table(
        to_raw_rows(read_flight_files(spark, source)), database, RAW_TABLE
    )


def rebuild_summary(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Run a full refresh of the raw and summary tables from ``source`` and return the summary."""
    return overwrite_table(
        delay_summary(reload_flights(spark, source, database)), database, SUMMARY_TABLE
    )


def append_with_schema_evolution(
    records: DataFrame, database: str, table: str
) -> DataFrame:
    """Append records to a table with an older schema, adding the delay type and load date columns."""
    return append_evolving(to_raw_rows(records, include_time=False), database, table)


def stream_flights(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint_dir: str,
    options: Intake = Intake(),
) -> StreamLoadResult:
    """Append flights from all files not yet loaded by a run with the same ``checkpoint_dir``."""
    ledger_dir = f"{checkpoint_dir}/{LEDGER_DIR}"
    raw_checkpoint = f"{checkpoint_dir}/{RAW_TABLE}"
    require_ledger(spark, ledger_dir, raw_checkpoint)
    raw_stream = to_raw_rows(
        stream_flight_files(spark, source, ledger_dir, options), report_to="dropped"
    )
    dropped_counts = stream_append(raw_stream, database, RAW_TABLE, raw_checkpoint)
    log.info("Rows dropped by each admission rule: %s", dropped_counts)
    return StreamLoadResult(scan_table(spark, database, RAW_TABLE), dropped_counts)


def audit_stream(
    spark: SparkSession, source: str, checkpoint_dir: str, options: Intake = Intake()
) -> DataFrame:
    """Report which files are ingested, pending or modified since ingestion for the stream at ``checkpoint_dir``."""
    return audit_ledger(spark, source, f"{checkpoint_dir}/{LEDGER_DIR}", options)


def update_summary_incrementally(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint_dir: str,
    options: Intake = Intake(),
) -> DataFrame:
    """Stream new files into the raw table, aggregate the new rows into the summary table, and return the summary."""
    stream_flights(spark, source, database, checkpoint_dir, options)
    summary_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(SUMMARY_PARTITIONS)}
    )
    summary = delay_summary(stream_table(summary_session, database, RAW_TABLE))
    refresh_summary(
        summary, database, SUMMARY_TABLE, f"{checkpoint_dir}/{SUMMARY_TABLE}"
    )
    spark.catalog.refreshTable(table_name(database, SUMMARY_TABLE))
    return scan_table(spark, database, SUMMARY_TABLE)
