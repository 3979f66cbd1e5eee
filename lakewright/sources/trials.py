"""Probe Parquet and ORC tables for readability by reading their files directly on the executors."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.sources.paths import connect

PROBE_ROWS = 5
# Self-describing file formats, and the file system URI schemes that PyArrow supports.
SUPPORTED_FORMATS = ("parquet", "orc")
SUPPORTED_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "s3n:", "gs:", "abfs:", "abfss:")


def can_probe_directly(provider: str | None, location: str | None) -> bool:
    """Return whether :func:`probe_table` supports this provider and location."""
    return provider in SUPPORTED_FORMATS and (location or "").startswith(
        SUPPORTED_SCHEMES
    )


def probe_table(provider: Column, location: Column) -> Column:
    """Read up to ``PROBE_ROWS`` rows of a table and return ``(read_error, rows_read)``, or null without a location."""

    @F.arrow_udf("struct<read_error: string, rows_read: int>")
    def probe_batch(providers: pa.Array, locations: pa.Array) -> pa.Array:
        results = [
            uri and _probe_location(fmt, uri)
            for fmt, uri in zip(providers.to_pylist(), locations.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"read_error": pa.string(), "rows_read": pa.int32()})
        )

    return probe_batch(provider, location)


def _probe_location(fmt: str, location: str) -> tuple[str | None, int | None]:
    rows_read = 0
    try:
        file_system, path = connect(quote(location, safe=":/@"))
        for file in _iter_data_files(file_system, file_system.get_file_info(path)):
            rows_read += len(
                ds.dataset(file, format=fmt, filesystem=file_system).head(
                    PROBE_ROWS, batch_size=PROBE_ROWS
                )
            )
            if rows_read >= PROBE_ROWS:
                break
    except (OSError, pa.ArrowException) as error:
        return f"{type(error).__name__}: {error}", None
    return None, min(rows_read, PROBE_ROWS)


def _iter_data_files(file_system: fs.FileSystem, entry: fs.FileInfo) -> Iterator[str]:
    """Yield the files that a table scan would read, listing directories lazily."""
    if entry.is_file:
        yield from [entry.path] if entry.size else []
        return
    for child in file_system.get_file_info(fs.FileSelector(entry.path)):
        if not child.base_name.startswith(".") and (
            not child.base_name.startswith("_") or "=" in child.base_name
        ):
            yield from _iter_data_files(file_system, child)
