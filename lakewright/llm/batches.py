"""Helpers for Spark tasks that process Arrow batches of text.

Per-text lists are stored as a flat array plus ``offsets``: the list for text ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 1024 * 1024
# Fixed overhead added to each row's text size, so that slices of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 256


def slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into non-empty slices of about ``slice_bytes`` bytes of text to bound task memory."""
    for batch in filter(len, batches):
        text_columns = (
            column for column in batch.columns if _is_string_or_binary(column.type)
        )
        lengths = (
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        )
        cumulative_bytes = np.cumsum(
            sum(lengths, np.full(len(batch), ROW_OVERHEAD_BYTES))
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *split_points, len(batch)])
        )


def _is_string_or_binary(data_type: pa.DataType) -> bool:
    return data_type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` (see :func:`slice_batches`) to produce the columns of ``schema``."""
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch), output_schema)
            for batch in slice_batches(batches, slice_bytes)
        ),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each partition's rows to rows of ``schema``, streaming both input and output in bounded batches."""
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, buffer_bytes = [], 0
        for row in func(rows):
            buffer.append(row)
            buffer_bytes += ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, (bytes, str, list))
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), output_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), output_schema)

    return df.mapInArrow(process_partition, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes ``factory(source)`` once per Python worker and job.

    ``source`` is broadcast, so it must be plain data whose size does not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into a flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, given the list lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flat array of words and the per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
    encoded = words.dictionary_encode()
    return hash_texts(encoded.dictionary), encoded.indices.to_numpy()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
