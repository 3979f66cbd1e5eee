"""Table inventory of a live catalog.

Only the driver can access the catalog, so it lists and describes the tables and writes the results page by page.
Plain file-based tables are then probed in a single job on the executors, regardless of how many there are.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.plans.parallelism import run_concurrently, task_count
from lakewright.plans.workspace import materialize, new_temp_path
from lakewright.sources.files import scan_parquet
from lakewright.sources.paths import create_folder
from lakewright.sources.tables import quoted, get_table_details
from lakewright.sources.trials import PROBE_ROWS, can_probe_directly, probe_table

SYSTEM_SCHEMA = "information_schema"
TABLES_PER_PAGE = 10_000

LISTING_SCHEMA = """
    catalog_name string, schema_name string, table_name string, provider string,
    storage_location string, metadata_location string, describe_error string, read_error string, rows_read int
"""


def catalog_inventory(
    spark: SparkSession, catalog: str | None = None, schemas: str = "*"
) -> DataFrame:
    """Return one row per table with its format, its locations, and the result of reading a few of its rows.

    ``schemas`` is a ``SHOW SCHEMAS`` pattern. Errors from describing or reading a table are recorded in its row and
    do not fail the inventory. Views and other tables that only Spark can read still need one small job each.
    """
    tables = _list_tables(spark, catalog or spark.catalog.currentCatalog(), schemas)
    listing_path = new_temp_path(spark, "tables")
    schema = to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))
    create_folder(spark, listing_path)
    while page := [
        partial(_inspect_table, spark, *name)
        for name in islice(tables, TABLES_PER_PAGE)
    ]:
        spark.createDataFrame(
            pa.Table.from_pylist(run_concurrently(spark, page), schema)
        ).write.parquet(listing_path, "append")

    unprobed_location = F.when(
        F.isnull("read_error") & F.isnull("rows_read"), F.col("storage_location")
    )
    return materialize(
        scan_parquet(spark, listing_path, LISTING_SCHEMA)
        .repartition(task_count(spark), "schema_name", "table_name")
        .withColumn("trial", probe_table(F.col("provider"), unprobed_location))
        .withColumns(
            {
                name: F.coalesce(name, f"trial.{name}")
                for name in ("read_error", "rows_read")
            }
        )
        .drop("trial")
    )


def _list_tables(
    spark: SparkSession, catalog: str, schemas: str
) -> Iterator[tuple[str, str, str]]:
    """Yield ``(catalog, schema, table)`` names, listing one schema at a time."""
    schema_rows = spark.sql(
        f"SHOW SCHEMAS IN {quoted(catalog)} LIKE :schemas", {"schemas": schemas}
    ).collect()
    for schema in (row[0].strip("`") for row in schema_rows):
        if schema.lower() != SYSTEM_SCHEMA:
            tables = spark.sql(f"SHOW TABLES IN {quoted(catalog, schema)}").collect()
            yield from (
                (catalog, schema, table.tableName)
                for table in tables
                if not table.isTemporary
            )


def _inspect_table(spark: SparkSession, catalog: str, schema: str, table: str) -> dict:
    entry = {"catalog_name": catalog, "schema_name": schema, "table_name": table}
    for probe, error_column in (
        (_describe_table, "describe_error"),
        (_probe_with_spark, "read_error"),
    ):
        if can_probe_directly(entry.get("provider"), entry.get("storage_location")):
            break
        try:
            entry |= probe(spark, quoted(catalog, schema, table))
        except Py4JJavaError as error:
            entry[error_column] = error.java_exception.toString()
        except PySparkException as error:
            entry[error_column] = str(error)
    return entry


def _describe_table(spark: SparkSession, name: str) -> dict:
    details = get_table_details(spark, name)
    property_match = re.search(
        r"[\[ ,]metadata_location=([^,\]]+)", details.get("table properties", "")
    )
    return {
        "provider": details.get("provider", "").lower() or None,
        "storage_location": details.get("location") or None,
        "metadata_location": details.get("metadata location")
        or (property_match and property_match[1]),
    }


def _probe_with_spark(spark: SparkSession, name: str) -> dict:
    return {"rows_read": len(spark.table(name).take(PROBE_ROWS))}
