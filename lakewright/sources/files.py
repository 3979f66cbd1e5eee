"""Writers for Parquet, JSON and CSV folders, and readers for Spark's output. Read paths may also be files or globs.

Writers fail if the path exists; they never overwrite. As usual in Spark, the readers skip names that start with an
underscore or a dot. Read externally named files through :mod:`lakewright.sources.landing`, which does not skip them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.functions.casts import to_data_type

# On a local file system Spark writes a checksum next to each file and would reject a file that was later edited.
NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files with headers, preserving leading and trailing whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet files. An explicit schema avoids the job that would infer it from the file footers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def store_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return scan_parquet(df.sparkSession, path, df.schema)


def scan_json(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines with an explicit schema, or one document or array per file if ``multiline`` is set.

    A malformed record fails the read, so that a corrupt report is not mistaken for a missing one.
    """
    return spark.read.json(
        path, to_data_type(schema), multiLine=multiline, mode="FAILFAST"
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of JSON Lines, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def store_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with :func:`write_json` and read it back."""
    write_json(df, path)
    return scan_json(df.sparkSession, path, df.schema)
