"""Streaming sources for landing directories and append-only tables. Each file is read once, however late it arrives.

Spark's built-in file source either ignores late files or keeps every file name in driver memory indefinitely. This
module tracks files in a persistent *ledger* instead. Each run lists the landing directory, anti-joins the listing with
the ledger on the executors, and appends the new files to it. The stream reads the ledger entries, and its tasks read
the files they reference.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.logic import first_match
from lakewright.plans.journal import AppendOnlyLog
from lakewright.plans.sizes import is_small
from lakewright.plans.skew import merge_join
from lakewright.sources.landing import (
    IN_PROGRESS_FILE_PATTERNS,
    data_files,
    matches_name_patterns,
    listed_file_path,
    parse_csv_lines,
)
from lakewright.sources.paths import glob_paths
from lakewright.sources.splits import plan_file_splits, read_lines, read_row_groups
from lakewright.sources.tables import table_name

LEDGER_SCHEMA = (
    "file string, root string, path string, size bigint, admitted_at timestamp"
)


@dataclass(frozen=True)
class Intake:
    """Options controlling which files a stream ingests and how many it processes per batch.

    ``unfinished`` holds regular expressions matching the names of files and directories still being uploaded. For
    producers that write directly to the final name, ``settle_seconds`` delays a file until it has been unmodified for
    that long. ``files_per_batch`` splits a backlog into smaller batches.
    """

    unfinished: Sequence[str] = IN_PROGRESS_FILE_PATTERNS
    settle_seconds: float = 0
    files_per_batch: int | None = None


def register_new_files(
    spark: SparkSession, path: str, ledger: str, intake: Intake = Intake()
) -> int:
    """Register new, fully uploaded files under ``path`` in the ledger at ``ledger`` and return their count.

    Files are identified by full path. A running stream picks up files registered by later calls. If two calls
    run concurrently, the slower one fails rather than registering duplicates.
    """
    ledger_log = AppendOnlyLog(spark, ledger, LEDGER_SCHEMA, exclusive=True)
    files_df, _ = data_files(spark, path, intake.unfinished)
    if intake.settle_seconds:
        files_df = files_df.filter(
            F.col("modified") <= time.time() - intake.settle_seconds
        )
    listing_df = files_df.select(
        listed_file_path().alias("file"),
        "root",
        "path",
        "size",
        F.now().alias("admitted_at"),
    )
    new_files_df = (
        listing_df
        if ledger_log.is_new
        else merge_join(listing_df, ledger_log.read(), "file", "anti")
    )
    return ledger_log.add(
        (
            new_files_df.coalesce(1)
            if is_small(new_files_df)
            else new_files_df.hint("rebalance")
        ),
        intake.files_per_batch or 0,
    )[1]


def require_ledger(spark: SparkSession, ledger: str, checkpoint: str) -> None:
    """Raise ``FileNotFoundError`` if ``checkpoint`` has recorded offsets but the ledger is missing.

    This happens when only one of the two directories is moved or restored. The next run would reload every file.
    """
    if (
        glob_paths(spark, f"{checkpoint}/offsets/[0-9]*")
        and AppendOnlyLog(spark, ledger, LEDGER_SCHEMA).is_new
    ):
        raise FileNotFoundError(
            f"The checkpoint {checkpoint} cannot go on without its ledger {ledger}"
        )


def audit_ledger(
    spark: SparkSession, path: str, ledger: str, intake: Intake = Intake()
) -> DataFrame:
    """Return ``(file, admitted_at, admitted_size, size, status)`` for every file under ``path`` or in the ledger.

    The status is 'admitted' (registered), 'waiting' (pending the next run), 'unfinished' (still uploading), 'gone'
    (no longer under ``path``) or 'changed' (size differs since registration). The stream does not reread a changed
    file, so the target table may be missing some of its rows.
    """
    files_df, _ = data_files(spark, path, unfinished=())
    listing_df = files_df.select(
        listed_file_path().alias("file"),
        "size",
        matches_name_patterns(intake.unfinished).alias("is_unfinished"),
    )
    ledger_df = (
        AppendOnlyLog(spark, ledger, LEDGER_SCHEMA)
        .read()
        .selectExpr("file", "admitted_at", "size AS admitted_size")
    )
    status_cases = [
        (F.isnull("size"), "gone"),
        (F.col("size") != F.col("admitted_size"), "changed"),
        (F.isnotnull("admitted_at"), "admitted"),
        (F.col("is_unfinished"), "unfinished"),
    ]
    joined_df = merge_join(ledger_df, listing_df, "file", "full")
    return joined_df.select(
        *ledger_df.columns, "size", first_match(status_cases, "waiting").alias("status")
    )


def stream_splits(
    spark: SparkSession, path: str, ledger: str, intake: Intake = Intake()
) -> DataFrame:
    """Run :func:`register_new_files`, then stream the splits of all files in the ledger.

    The ledger is tied to the stream's checkpoint: use the same pair of directories on every run.
    """
    register_new_files(spark, path, ledger, intake)
    read_options = {"maxFilesPerTrigger": 1} if intake.files_per_batch else {}
    return plan_file_splits(
        AppendOnlyLog(spark, ledger, LEDGER_SCHEMA)
        .stream(**read_options)
        .select("root", "path", "size")
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    ledger: str,
    intake: Intake = Intake(),
) -> DataFrame:
    """Stream headerless CSV files via :func:`stream_splits`, producing the same records as the batch reader."""
    lines_df = read_lines(stream_splits(spark, path, ledger, intake))
    csv_lines_df = lines_df.select(
        F.substring_index("path", "/", -1).alias("source_file"),
        F.col("line").alias("csv_line"),
    )
    return parse_csv_lines(csv_lines_df, schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    ledger: str,
    intake: Intake = Intake(),
) -> DataFrame:
    """Stream rows from Parquet files via :func:`stream_splits`."""
    return read_row_groups(stream_splits(spark, path, ledger, intake), schema)


def stream_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Stream the existing and newly appended rows of a table."""
    return spark.readStream.table(table_name(database, table))
