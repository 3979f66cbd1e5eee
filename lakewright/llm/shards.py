"""Sorted, sharded output: deterministic range partitioning, atomic file writes, and manifest-based commits."""

import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.corpus import ROW_KEY
from lakewright.sources.files import scan_json, write_json
from lakewright.sources.paths import connect, exists

SHARD_BYTES = 32 * 1024 * 1024
SAMPLES_PER_SHARD = 16
MAX_SHARDS = 65_536


def compute_shard_bounds(
    df: DataFrame, size: Column, shard_bytes: int, max_shards: int
) -> list[tuple[int, int]]:
    """Return the row keys that split the sorted rows into ranges of about ``shard_bytes``.

    Rows are sampled by a hash of their key, with probability proportional to ``size``. Unlike the sampling in Spark's
    own range partitioning, this gives the same bounds on every run, regardless of how the input is partitioned.

    ``max_shards`` limits the number of keys collected to the driver. Raises ``ValueError`` if more shards are needed.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 11) / 2.0**53
    prioritized = df.select(*ROW_KEY, (uniform / (size + 1)).alias("priority"))
    sample = prioritized.filter(
        F.col("priority") < SAMPLES_PER_SHARD / shard_bytes
    ).distinct()
    keys = [
        row[:2]
        for row in sample.orderBy(*ROW_KEY).take(max_shards * SAMPLES_PER_SHARD + 1)
    ]
    if len(keys) > max_shards * SAMPLES_PER_SHARD:
        raise ValueError(
            f"{max_shards} shards of {shard_bytes} bytes are too few; raise max_shards or shard_bytes"
        )
    return keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def range_partition_and_sort(
    df: DataFrame, bounds: list[tuple[int, int]], *then_by: Column
) -> DataFrame:
    """Add a ``shard`` index column, repartition to one shard per partition, and sort each partition by row key."""
    bounds_json = json.dumps([dict(zip(ROW_KEY, bound)) for bound in bounds])
    lower_bounds = F.from_json(
        F.lit(bounds_json), "array<struct<id_key: bigint, content_key: bigint>>"
    )

    def bisect(shard: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, shard + step - 1) <= F.struct(*ROW_KEY), shard + step
        ).otherwise(shard)

    steps = F.lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return (
        df.withColumn("shard", F.aggregate(steps, F.lit(0), bisect))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(*ROW_KEY, *then_by)
    )


@contextmanager
def atomic_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file from within a task under a temporary name, and rename it once it is complete.

    Every task attempt writes the same bytes, so it does not matter which attempt renames last.
    """
    file_system, folder = connect(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid4().hex}.tmp"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1024 * 1024
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access from within a task."""
    file_system, folder = connect(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def commit_manifest(files: DataFrame, folder: str) -> None:
    """Run the job that writes the files and record them in a manifest. Only then is the folder visible to readers."""
    write_json(files, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder's committed manifest, or raise ``FileNotFoundError`` if there is none."""
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"No committed manifest in {folder}")
    return scan_json(spark, f"{folder}/manifest", schema)


def repartition_by_shard(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to one partition per shard for parallel reads."""
    max_shard = manifest.agg(F.max("shard")).first()[0] or 0
    return manifest.repartitionById(max_shard + 1, "shard")
