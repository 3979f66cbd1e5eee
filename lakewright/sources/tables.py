"""Catalog table utilities. Names are always quoted as identifiers, never interpolated into SQL unescaped."""

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import dropwhile
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.casts import to_data_type
from lakewright.operators.conversion import CastMode, cast_columns
from lakewright.sources.layouts import (
    DEFAULT_FORMAT,
    PLAIN_FILE_FORMATS,
    Layout,
    TableMetadata,
    describe_table,
)
from lakewright.sources.paths import exists, rename

# Staging tables are named <target table><marker><random write ID>.
STAGING_TABLE_MARKER = "__successor_"
# Table property set on a staging table once all of its rows and partitions are written.
WRITE_COMPLETE_PROPERTY = "lakewright.complete"

log = logging.getLogger(__name__)


class TableInUse(Exception):
    """Raised when a write is rejected because readers would not see all of the table's rows afterwards."""


def quoted(*parts: str) -> str:
    """Return a multi-part SQL identifier with each part escaped and backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def table_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name. ``database`` is either ``schema`` or ``catalog.schema``."""
    return quoted(*database.split("."), table)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    statement = f"CREATE SCHEMA IF NOT EXISTS {quoted(*database.split('.'))}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Create an empty table and its database if they do not exist."""
    create_database(spark, database)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name(database, table)} ({to_data_type(schema).toDDL()}) "
        f"USING {quoted(fmt)} {partition_clause}"
    )


def register_files(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType | str,
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Register existing files as an external table without copying them. Dropping the table keeps the files."""
    spark.catalog.createTable(
        table_name(database, table), path, fmt, to_data_type(schema)
    )


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether the catalog has a table or view with this name."""
    return spark.catalog.tableExists(table_name(database, table))


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop the table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {table_name(database, table)}")


def scan_table(spark: SparkSession, database: str | None, table: str) -> DataFrame:
    """Read a table or view. Without a database, resolve it as a temporary view or in the current database."""
    return spark.table(
        quoted(table) if database is None else table_name(database, table)
    )


def _reject_streaming_sink(spark: SparkSession, database: str, table: str) -> None:
    """Raise if the table is a streaming sink, since readers ignore files missing from its ``_spark_metadata`` log."""
    if table_exists(spark, database, table):
        location = get_table_details(spark, table_name(database, table)).get("location")
        if location and exists(spark, f"{location}/_spark_metadata"):
            raise TableInUse(
                f"{database}.{table} is filled by a stream and takes no batch writes"
            )


def _get_layout_and_metadata(
    spark: SparkSession, database: str, table: str
) -> tuple[Layout, TableMetadata]:
    """Return the table's layout and metadata, or only its format if that format manages its own layout."""
    name = table_name(database, table)
    fmt = DEFAULT_FORMAT
    if table_exists(spark, database, table):
        fmt = get_table_details(spark, name).get("provider", "").lower()
        if fmt in PLAIN_FILE_FORMATS:
            return describe_table(spark, name)
    return Layout(fmt or DEFAULT_FORMAT), TableMetadata()


def resolve_layout(
    spark: SparkSession, database: str, table: str, fmt: Layout | str | None = None
) -> Layout:
    """Return the layout for a write, defaulting to the table's current layout, or plain Parquet for a new table.

    ``fmt`` is either a full replacement layout or a format name, which preserves partitioning and bucketing.
    """
    if isinstance(fmt, Layout):
        return fmt
    current, _ = _get_layout_and_metadata(spark, database, table)
    return (
        current
        if fmt is None or fmt.lower() == current.fmt
        else replace(current, fmt=fmt.lower(), options={})
    )


def _save_table(
    df: DataFrame, database: str, table: str, mode: str, fmt: Layout | str | None
) -> DataFrame:
    spark = df.sparkSession
    create_database(spark, database)
    finish_overwrite(spark, database, table)
    _reject_streaming_sink(spark, database, table)
    resolve_layout(spark, database, table, fmt).writer(df).saveAsTable(
        table_name(database, table), mode=mode
    )
    return scan_table(spark, database, table)


def append_table(
    df: DataFrame, database: str, table: str, fmt: Layout | str | None = None
) -> DataFrame:
    """Append to the table, creating it if needed, and return it. Not idempotent: a rerun appends the rows again.

    The write uses the table's partitioning and bucketing; see :func:`resolve_layout`.
    """
    return _save_table(df, database, table, "append", fmt)


def overwrite_table(
    df: DataFrame, database: str, table: str, fmt: Layout | str | None = None
) -> DataFrame:
    """Overwrite the table's data and schema, creating it if needed, and return it.

    Spark truncates a plain-file table before writing, so the data is written to a staging table and then swapped in.
    Readers still see the old rows during the write and after a failed one. Comments and properties are preserved,
    as is the layout unless ``fmt`` overrides it; see :func:`resolve_layout`.

    An external table stays external and keeps its location. New files are staged in a hidden sibling directory,
    and the commit swaps the two directories. The catalog does not own the old files, so they are retained as
    ``_<directory>.replaced-<id>`` and restored if the commit fails.
    """
    spark = df.sparkSession
    create_database(spark, database)
    finish_overwrite(spark, database, table)
    layout = resolve_layout(spark, database, table, fmt)
    if layout.fmt not in PLAIN_FILE_FORMATS or not table_exists(spark, database, table):
        return _save_table(df, database, table, "overwrite", layout)

    _reject_streaming_sink(spark, database, table)
    details = get_table_details(spark, table_name(database, table))
    write_id = uuid4().hex
    staging_name, (_, metadata) = table_name(
        database, f"{table}{STAGING_TABLE_MARKER}{write_id}"
    ), _get_layout_and_metadata(spark, database, table)
    if metadata.withheld:
        log.warning(
            "%s.%s loses the settings that the catalog hides: %s",
            database,
            table,
            ", ".join(metadata.withheld),
        )
    writer = layout.writer(metadata.on_columns(df))
    if details.get("type") == "EXTERNAL":
        writer = writer.option(
            "path", _make_sibling_path(details["location"], "staged", write_id)
        )
    writer.saveAsTable(staging_name)
    metadata.put_on(spark, staging_name, {WRITE_COMPLETE_PROPERTY: "true"})
    finish_overwrite(spark, database, table)
    return scan_table(spark, database, table)


def finish_overwrite(spark: SparkSession, database: str, table: str) -> None:
    """Swap in the table's completed staging table, if any, such as one left by a crash in :func:`overwrite_table`.

    The staging table is removed from the catalog last, so this is safe to retry. Appends, inserts and overwrites
    call it first.
    """
    name = table_name(database, table)
    show_tables_sql = f"SHOW TABLES IN {quoted(*database.split('.'))} LIKE :pattern"
    for row in spark.sql(
        show_tables_sql, {"pattern": f"*{STAGING_TABLE_MARKER}*"}
    ).collect():
        target_table = row.tableName.rpartition(STAGING_TABLE_MARKER)[0]
        staging_name = table_name(database, row.tableName)
        if (
            target_table.lower() != table.lower()
            or WRITE_COMPLETE_PROPERTY
            not in describe_table(spark, staging_name)[1].properties
        ):
            continue
        if (details := get_table_details(spark, staging_name))["type"] == "EXTERNAL":
            _commit_external(
                spark,
                database,
                table,
                row.tableName,
                _get_original_path(details["location"]),
            )
        else:
            drop_table(spark, database, table)
            spark.sql(f"ALTER TABLE {staging_name} RENAME TO {quoted(table)}")
            _finalize_staging_table(spark, name)


def _commit_external(
    spark: SparkSession, database: str, table: str, successor: str, destination: str
) -> None:
    """Move the files of the staging table ``successor`` to ``destination`` and register them as ``table``."""
    write_id = successor.rpartition(STAGING_TABLE_MARKER)[2]
    staging_path, backup_path = (
        _make_sibling_path(destination, label, write_id)
        for label in ("staged", "replaced")
    )
    if exists(spark, staging_path):
        try:
            if exists(spark, destination):
                rename(spark, destination, backup_path)
            rename(spark, staging_path, destination)
        except Exception:
            if not exists(spark, destination):
                rename(spark, backup_path, destination)
            if not exists(spark, backup_path):
                drop_table(spark, database, successor)
            raise
    drop_table(spark, database, table)
    name = table_name(database, table)
    staging_name = table_name(database, successor)
    spark.sql(
        f"CREATE TABLE {name} LIKE {staging_name} LOCATION :location",
        {"location": destination},
    )
    describe_table(spark, staging_name)[1].put_on(spark, name)
    _finalize_staging_table(spark, name)
    drop_table(spark, database, successor)


def _finalize_staging_table(spark: SparkSession, name: str) -> None:
    """Sync the moved partitions and clear the completion marker once a staging table has its final name and path."""
    if describe_table(spark, name)[0].partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.sql(
        f"ALTER TABLE {name} UNSET TBLPROPERTIES (:mark)",
        {"mark": WRITE_COMPLETE_PROPERTY},
    )


def _make_sibling_path(directory: str, label: str, write_id: str) -> str:
    """Return a hidden sibling path of ``directory``, escaping ``=`` so Spark does not treat it as a partition."""
    parent, _, name = directory.rstrip("/").rpartition("/")
    if parent.endswith(":/") or not parent:
        raise ValueError(
            f"A table at the top of its store has no room beside it for staged files: {directory}"
        )
    return (
        f"{parent}/_{name.replace('%', '%25').replace('=', '%3D')}.{label}-{write_id}"
    )


def _get_original_path(sibling_path: str) -> str:
    """Return the directory from which :func:`_make_sibling_path` derived ``sibling_path``."""
    parent, _, name = sibling_path.rpartition("/")
    return f"{parent}/{unquote(name.removeprefix('_').rpartition('.')[0])}"


def change_layout(
    spark: SparkSession, database: str, table: str, layout: Layout
) -> DataFrame:
    """Rewrite a table in a new layout, with the same guarantees as :func:`overwrite_table`, and return it.

    Concurrent writes are not supported: rows appended during the rewrite are lost.
    """
    finish_overwrite(spark, database, table)
    return overwrite_table(scan_table(spark, database, table), database, table, layout)


def create_sample_table(
    df: DataFrame,
    database: str,
    table: str,
    rows: int = 1000,
    fmt: Layout | str | None = None,
) -> DataFrame:
    """Create a test table from at most ``rows`` rows and return it. An existing table is left unchanged."""
    return _save_table(df.limit(rows), database, table, "ignore", fmt)


def append_evolving(
    df: DataFrame, database: str, table: str, fmt: Layout | str | None = None
) -> DataFrame:
    """Append by column name with schema evolution, adding any new columns first, and return the table.

    Existing files are not rewritten. New columns are null for existing rows, and columns missing from ``df``
    are null for appended rows.
    """
    spark = df.sparkSession
    name = table_name(database, table)
    create_database(spark, database)
    finish_overwrite(spark, database, table)
    if not table_exists(spark, database, table):
        return append_table(df, database, table, fmt)

    _reject_streaming_sink(spark, database, table)
    existing_columns = {column.lower() for column in spark.table(name).columns}
    added_schema = StructType(
        [field for field in df.schema if field.name.lower() not in existing_columns]
    )
    if added_schema.fields:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({added_schema.toNullable().toDDL()})"
        )

    input_columns = {column.lower() for column in df.columns}
    aligned_columns = [
        df[quoted(c)] if c.lower() in input_columns else F.lit(None)
        for c in spark.table(name).columns
    ]
    df.select(*aligned_columns).write.insertInto(name)
    return spark.table(name)


def insert_with_cast(
    df: DataFrame, database: str, table: str, mode: CastMode = "strict"
) -> DataFrame:
    """Insert by position, casting to the table's column types, and return the table.

    A value that cannot be cast fails the insert in ``strict`` mode and is stored as null in ``try`` mode.
    """
    spark = df.sparkSession
    name = table_name(database, table)
    finish_overwrite(spark, database, table)
    _reject_streaming_sink(spark, database, table)
    target_schema = spark.table(name).schema
    cast_df = cast_columns(
        df.toDF(*target_schema.names), {f.name: f.dataType for f in target_schema}, mode
    )
    cast_df.write.insertInto(name)
    return spark.table(name)


def replace_partitions(
    df: DataFrame, database: str, table: str, partition_by: Sequence[str]
) -> None:
    """Overwrite the partitions of a Parquet table that appear in ``df``, without listing the other partitions."""
    spark = df.sparkSession
    name = table_name(database, table)
    observation = Observation()
    partition_values = F.array(
        *(F.col(column).cast("string") for column in partition_by)
    )
    rebalanced_df = df.hint("rebalance", *partition_by).observe(
        observation, F.collect_set(F.to_json(partition_values)).alias("values")
    )
    # Writing to the table's path scopes dynamic partition overwrite to this write; an insert would require
    # setting it for the whole session.
    writer = rebalanced_df.write.option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by)
    writer.parquet(get_table_details(spark, name)["location"], mode="overwrite")

    def format_partition_spec(values_json: str) -> str:
        pairs = zip(partition_by, json.loads(values_json))
        return f"PARTITION ({', '.join(f'{quoted(column)} = {json.dumps(value)}' for column, value in pairs)})"

    if written_partitions := observation.get["values"]:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(format_partition_spec, written_partitions))}"
        )
    spark.catalog.refreshTable(name)


def get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the detailed table information from ``DESCRIBE EXTENDED``, keyed by lowercase label."""
    describe_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    entries = ((row.col_name.strip().lower(), row.data_type) for row in describe_rows)
    return dict(
        dropwhile(lambda entry: entry[0] != "# detailed table information", entries)
    )
