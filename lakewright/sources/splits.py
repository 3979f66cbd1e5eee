"""Readers for files listed in a DataFrame or stream, rather than discovered under a path by the Spark driver.

Large files are divided into *splits*, byte ranges that are read by separate tasks. Each line or row group belongs to
exactly one split. Python only fetches the bytes; Spark splits them into lines and parses them.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.functions.casts import to_data_type
from lakewright.plans.parallelism import task_count
from lakewright.plans.sizes import split_bytes
from lakewright.sources.listing import Batches
from lakewright.sources.paths import connect

# Compression formats that PyArrow decompresses. These files are not splittable and must be read from the start.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst|lz4)$"
BLOCK_BYTES = 1024 * 1024
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
MAX_FILE_OFFSET = 2**63 - 1


def plan_file_splits(files: DataFrame) -> DataFrame:
    """Expand ``(root, path, size, ...)`` rows into one row per byte range ``[start, end)``, repartitioned across all tasks.

    The split size is ``spark.sql.files.maxPartitionBytes``, as in Spark's built-in readers.
    """
    split_size = split_bytes(files.sparkSession)
    start = F.col("start")
    last_byte = F.when(F.col("path").rlike(COMPRESSED_FILE_PATTERN), 0).otherwise(
        F.greatest(F.col("size") - 1, F.lit(0))
    )
    return (
        files.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(split_size)))
        )
        .withColumn(
            "end",
            F.when(start + split_size <= last_byte, start + split_size).otherwise(
                MAX_FILE_OFFSET
            ),
        )
        .repartition(task_count(files.sparkSession))
    )


def map_splits(
    splits: DataFrame,
    read: Callable[[pa.NativeFile, dict], Iterator[list]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``read`` on each split, with the file positioned at ``start``, and return the columns it yields as a DataFrame.

    A missing file fails the job unless ``spark.sql.files.ignoreMissingFiles`` is enabled.
    """
    arrow_schema = to_arrow_schema(to_data_type(schema))
    skip_missing = (
        splits.sparkSession.conf.get("spark.sql.files.ignoreMissingFiles").lower()
        == "true"
    )

    def read_partition(batches: Batches) -> Batches:
        cached_connect = cache(connect)
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, base = cached_connect(split["root"])
            is_compressed = re.search(COMPRESSED_FILE_PATTERN, split["path"])
            opener = (
                file_system.open_input_stream
                if is_compressed
                else file_system.open_input_file
            )
            try:
                file = opener(f"{base}/{split['path']}")
            except FileNotFoundError:
                if skip_missing:
                    continue
                raise
            with file:
                if split["start"]:
                    file.seek(split["start"])
                yield from (
                    pa.record_batch(columns, arrow_schema)
                    for columns in read(file, split)
                )

    return splits.mapInArrow(read_partition, schema)


def read_lines(splits: DataFrame) -> DataFrame:
    """Return ``(path, line)`` for each non-empty line of text. Lines may end with LF, CRLF or CR."""

    def read_blocks(file: pa.NativeFile, split: dict) -> Iterator[list]:
        return (
            [[split["path"]], [block]]
            for block in _iter_line_blocks(file, split["start"], split["end"])
        )

    text = F.replace(F.col("block").cast("string"), F.lit("\r"), F.lit("\n"))
    lines = map_splits(splits, read_blocks, "path string, block binary").select(
        "path", F.explode(F.split(text, "\n"))
    )
    return lines.toDF("path", "line").where(F.col("line") != "")


def read_row_groups(splits: DataFrame, schema: StructType | str) -> DataFrame:
    """Read the columns of ``schema`` from Parquet file splits. Columns missing from a file are null."""
    return map_splits(
        splits, partial(_iter_row_groups, to_arrow_schema(to_data_type(schema))), schema
    )


def _iter_line_blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield blocks of the lines that follow a line terminator within the split, plus the first line if ``start`` is 0."""
    line_end = re.compile(rb"[\r\n]")
    offset = start
    pending = []
    in_split = start == 0
    while block := file.read(BLOCK_BYTES):
        data_start = (
            len(BYTE_ORDER_MARK)
            if offset == 0 and block.startswith(BYTE_ORDER_MARK)
            else 0
        )
        if not in_split and (match := line_end.search(block)):
            data_start, in_split = match.start(), True
        if in_split and (
            match := line_end.search(block, max(end - offset, data_start))
        ):
            pending.append(block[data_start : match.start()])
            break
        if (
            in_split
            and (last_line_end := max(block.rfind(b"\n"), block.rfind(b"\r")))
            >= data_start
        ):
            yield b"".join([*pending, block[data_start:last_line_end]])
            pending = [block[last_line_end:]]
        elif in_split:
            pending.append(block[data_start:])
        offset += len(block)
    yield b"".join(pending)


def _iter_row_groups(
    schema: pa.Schema, file: pa.NativeFile, split: dict
) -> Iterator[list]:
    """Yield column batches from the split's row groups, which are assigned to splits as if they were equal in size."""
    parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    num_groups = parquet_file.num_row_groups
    file_columns = {name.lower(): name for name in parquet_file.schema_arrow.names}
    row_groups = [
        group
        for group in range(num_groups)
        if split["start"] <= group * split["size"] // num_groups < split["end"]
    ]
    names = [file_columns.get(name.lower()) for name in schema.names]
    for batch in (
        parquet_file.iter_batches(
            row_groups=row_groups, columns=list(filter(None, names))
        )
        if row_groups
        else ()
    ):
        columns = (batch[name] if name else pa.nulls(len(batch)) for name in names)
        yield [
            column.cast(data_type) for column, data_type in zip(columns, schema.types)
        ]
