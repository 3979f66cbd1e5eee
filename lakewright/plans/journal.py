"""An append-only log that checkpoints a job's progress to a directory so that a later run can resume."""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.sources.files import scan_parquet
from lakewright.sources.paths import (
    qualify_path,
    get_hadoop_class,
    rename,
    resolve_path,
)


class AppendOnlyLog:
    """An append-only Parquet table. Each entry is written to a hidden staging path and committed by renaming it.

    An entry may have more columns than ``schema``. An ``exclusive`` log numbers its entries sequentially and raises
    ``OSError`` on append if another run has committed an entry since this instance was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        exclusive: bool = False,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = schema
        self.exclusive = exclusive
        file_system, hadoop_path = resolve_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        self.entries = len(
            file_system.listStatus(
                hadoop_path, get_hadoop_class(spark, "GlobFilter")("entry-*")
            )
        )
        self.is_new = not self.entries

    def read(self) -> DataFrame:
        """Read the rows of all committed entries."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Stream the rows of existing and future entries, passing ``options`` to Spark's file source."""
        return self.spark.readStream.load(
            self.folder, "parquet", self.schema, recursiveFileLookup="true", **options
        )

    def add(self, df: DataFrame, rows_per_file: int = 0) -> tuple[DataFrame, int]:
        """Evaluate ``df`` once and append it as an entry unless it is empty. Return the written rows and row count."""
        staging_path = f"{self.folder}/_draft-{uuid4().hex}"
        observation = Observation()
        entry_path = (
            f"{self.folder}/entry-{self.entries if self.exclusive else uuid4().hex}"
        )
        observed = df.observe(observation, F.count("*").alias("rows"))
        observed.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
        if not observation.get["rows"]:
            file_system, hadoop_path = resolve_path(self.spark, staging_path)
            file_system.delete(hadoop_path, True)
            return df.limit(0), 0
        rename(self.spark, staging_path, entry_path)
        self.entries += 1
        return scan_parquet(self.spark, entry_path, df.schema), observation.get["rows"]
