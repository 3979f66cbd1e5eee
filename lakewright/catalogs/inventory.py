"""Report on a live catalog and export its inventory in the format that the audits read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.datasets import SCHEMAS
from lakewright.plans.parallelism import task_count
from lakewright.sources.catalog import catalog_inventory
from lakewright.sources.files import store_parquet
from lakewright.sources.trees import file_text


def summarize_readability(inventory: DataFrame) -> DataFrame:
    """Summarize a :func:`catalog_inventory`: each table's format, and whether it has a location and is readable."""
    return inventory.select(
        "table_name",
        "provider",
        F.isnotnull("storage_location").alias("has_location"),
        F.isnull("read_error").alias("readable"),
        "rows_read",
    )


def export_inventory(
    spark: SparkSession,
    output_path: str,
    catalog: str | None = None,
    schemas: str = "*",
) -> DataFrame:
    """Write a catalog's inventory as a ``catalog_tables`` table to the new directory ``output_path`` and return it.

    Metadata files are read on the executors; ``metadata_text`` is null if a file is unreadable. The sync state is
    always null because it is only available from the remote warehouse.
    """
    tables = catalog_inventory(spark, catalog, schemas).withColumn(
        "table_id", F.xxhash64("catalog_name", "schema_name", "table_name")
    )
    repartitioned = tables.repartition(task_count(spark), "table_id")
    with_metadata = repartitioned.withColumn(
        "metadata_text", file_text(F.col("metadata_location"))
    )
    return store_parquet(
        with_metadata.to(StructType.fromDDL(SCHEMAS["catalog_tables"])), output_path
    )
