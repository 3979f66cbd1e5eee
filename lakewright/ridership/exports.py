"""Ingestion of ridership exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakewright.datasets import SCHEMAS
from lakewright.operators.conversion import cast_columns
from lakewright.operators.profiles import value_range
from lakewright.sources.landing import scan_csv_inferred, scan_landing_files
from lakewright.sources.tables import overwrite_table

RIDERSHIP_TABLE = "daily_ridership"


def publish_ridership(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Overwrite the database's ridership table with a Parquet export and return a summary of the new contents."""
    table = overwrite_table(
        scan_landing_files(spark, source, SCHEMAS["ridership"], "parquet"),
        database,
        RIDERSHIP_TABLE,
    )
    return table.agg(
        F.count("*").alias("records"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct("rail_line").alias("rail_lines"),
        F.count_distinct("municipality").alias("municipalities"),
        *value_range("service_date", "first_date", "last_date"),
    )


def import_ridership_csv(
    spark: SparkSession, source: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV export with a header and widen its inferred types to match the ridership schema.

    Set ``multiline`` if values may contain line breaks; files can then no longer be split across tasks.
    """
    schema = StructType.fromDDL(SCHEMAS["ridership"])
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    inferred_df = scan_csv_inferred(spark, source, string_columns, multiline)
    target_types = {
        field.name: field.dataType
        for field in schema
        if field.name not in string_columns
    }
    return cast_columns(inferred_df, target_types, "strict").select(*schema.names)
