"""Table storage layout and catalog metadata, both of which are preserved across writes.

Readers depend on the layout for partition pruning, shuffle-free bucketed joins, and the file format.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.logic import named

DEFAULT_FORMAT = "parquet"
PLAIN_FILE_FORMATS = ("parquet", "orc", "json", "csv")
# Placeholder that the catalog returns for settings it considers sensitive.
REDACTED = "*********(redacted)"


class LayoutError(ValueError):
    """Raised when a layout is inconsistent, or is incompatible with the data or the write mode."""


@dataclass(frozen=True)
class Layout:
    """A table's file format, partitioning and bucketing. ``options`` are format options, such as a CSV separator."""

    fmt: str = DEFAULT_FORMAT
    partition_by: Sequence[str] = ()
    buckets: int = 0
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.buckets > 0) != bool(self.bucket_by) or (
            self.sort_by and not self.bucket_by
        ):
            raise LayoutError(
                "Buckets need both a number and columns, and only buckets can be sorted"
            )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` with this layout. Raises ``LayoutError`` if a layout column is missing."""
        available = {name.lower() for name in df.columns}
        required = (*self.partition_by, *self.bucket_by, *self.sort_by)
        if missing := [name for name in required if name.lower() not in available]:
            raise LayoutError(
                f"The rows lack columns that the table is laid out by: {', '.join(missing)}"
            )
        writer = self._gathered(df).write.format(self.fmt).options(**self.options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if self.bucket_by:
            writer = writer.bucketBy(self.buckets, *self.bucket_by)
        return writer.sortBy(*self.sort_by) if self.sort_by else writer

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition and bucket, so that tasks do not each write a small file to every one of them.

        Unlike a repartition, a rebalance splits skewed partitions that are too large for one task.
        """
        partition_cols = list(map(named, self.partition_by))
        if not self.bucket_by:
            return df.hint("rebalance", *partition_cols) if partition_cols else df
        bucket_id = F.pmod(F.hash(*map(named, self.bucket_by)), self.buckets)
        return (
            df.withColumn("_bucket_number", bucket_id)
            .hint("rebalance", *partition_cols, "_bucket_number")
            .drop("_bucket_number")
        )


@dataclass(frozen=True)
class TableMetadata:
    """A table's catalog comments and properties. ``withheld`` lists the keys of settings that the catalog redacts."""

    comment: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    withheld: Sequence[str] = ()

    def on_columns(self, df: DataFrame) -> DataFrame:
        """Apply the table's column comments to matching columns of ``df``, without overwriting existing comments."""
        for column in df.schema:
            if (comment := self.column_comments.get(column.name.lower())) is not None:
                df = df.withMetadata(
                    column.name, {"comment": comment, **column.metadata}
                )
        return df

    def put_on(
        self,
        spark: SparkSession,
        table_name: str,
        extra_properties: Mapping[str, str] | None = None,
    ) -> None:
        """Set the table comment, then set all table properties in a single statement."""
        if self.comment is not None:
            spark.sql(
                f"COMMENT ON TABLE {table_name} IS :comment", {"comment": self.comment}
            )
        if properties := {**self.properties, **(extra_properties or {})}:
            # Use named parameter markers because Spark binds positional ones incorrectly in a property list.
            assignments = ", ".join(
                f":key{n} = :value{n}" for n in range(len(properties))
            )
            keys = {f"key{n}": key for n, key in enumerate(properties)}
            values = {f"value{n}": value for n, value in enumerate(properties.values())}
            spark.sql(
                f"ALTER TABLE {table_name} SET TBLPROPERTIES ({assignments})",
                keys | values,
            )


def describe_table(
    spark: SparkSession, table_name: str
) -> tuple[Layout, TableMetadata]:
    """Return the layout and metadata of a table in a plain file format, omitting settings that the catalog redacts."""
    table_info = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").first()[0]
    )
    settings = [
        table_info.get(section, {})
        for section in ("storage_properties", "table_properties")
    ]
    redacted_keys = [
        key for props in settings for key, value in props.items() if value == REDACTED
    ]
    options, properties = (
        {key: value for key, value in props.items() if value != REDACTED}
        for props in settings
    )
    partition_by, *bucket_spec = (
        tuple(table_info.get(f"{kind}_columns", ()))
        for kind in ("partition", "bucket", "sort")
    )
    comments = {
        column["name"].lower(): column["comment"]
        for column in table_info["columns"]
        if "comment" in column
    }
    return (
        Layout(
            table_info["provider"].lower(),
            partition_by,
            table_info.get("num_buckets", 0),
            *bucket_spec,
            options,
        ),
        TableMetadata(table_info.get("comment"), comments, properties, redacted_keys),
    )
