"""Store a corpus as a single stream of token ids in compressed byte or bit planes.

The stream is split into fixed-size blocks. Each block is transposed so that the first bytes (or bits) of all its ids
are contiguous, followed by the second ones, and so on. High-order planes are nearly constant and low-order planes have
their own distributions, so each plane is compressed separately with Zstandard.

An output folder contains one file per ``doc_id`` range and a manifest. File layout (all integers little-endian):

1. the planes of each block, one Zstandard frame each;
2. the chunk index: the start offset of each frame and the end offset of the last (64 bits each);
3. the document index: each document's id and token count (64 bits each);
4. the footer, packed as ``FOOTER_FORMAT``.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.llm import shards
from lakewright.llm.batches import (
    Batches,
    arrow_schema,
    map_rows,
    cache_per_worker,
    slice_batches,
)
from lakewright.llm.corpus import id_from_row_key, row_key, sanitize_text
from lakewright.llm.encoders import TextEncoder, WordEncoder
from lakewright.llm.tokens import ID_TYPE
from lakewright.sources.paths import as_uri, create_folder

MAGIC = b"IDPLANE1"
# Fields: bits per plane, ids per block, token count, document count, chunk index offset, MAGIC.
FOOTER_FORMAT = "<5q8s"
MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
)


@dataclass(frozen=True)
class PlaneLayout:
    """``plane_bits`` is 8 for byte planes or 1 for bit planes. Reads decompress whole blocks of ``block_ids`` ids."""

    plane_bits: int = 8
    block_ids: int = 131_072

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "Planes are 1 or 8 bits wide, and a block holds at least one id"
            )

    @property
    def planes(self) -> int:
        """The number of planes per block."""
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block into one row of bytes per plane, least significant first."""
        planes = np.ascontiguousarray(
            ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        return (
            planes
            if self.plane_bits == 8
            else np.packbits(np.unpackbits(planes, 0, bitorder="little"), 1)
        )

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a block's ``count`` ids from its planes."""
        if self.plane_bits == 1:
            planes = np.packbits(np.unpackbits(planes, 1, count), 0, bitorder="little")
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()


def write_token_planes(
    documents: DataFrame,
    target: str,
    tokenizer_path: Path | str,
    end_id: int,
    *,
    by_word: bool = False,
    layout: PlaneLayout = PlaneLayout(),
    shard_bytes: int = shards.SHARD_BYTES,
    max_shards: int = shards.MAX_SHARDS,
) -> None:
    """Encode each text without special tokens, append ``end_id``, and write all ids to the new folder ``target``.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. Duplicate rows
    are kept. A null or empty text encodes to just ``end_id``, and empty input produces an empty manifest. Output is
    deterministic, with one file per ``shard_bytes`` of text. Raises ``ValueError`` if that exceeds ``max_shards``.

    ``tokenizer_path`` is a JSON file from the ``tokenizers`` library. Set ``by_word`` if the tokenizer discards
    whitespace and splits both on whitespace and wherever punctuation follows a letter. Each worker then encodes each
    distinct word only once, which is several times faster.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        spark, WordEncoder if by_word else TextEncoder, tokenizer_json
    )
    create_folder(spark, target)
    folder = as_uri(spark, target)
    manifest_schema = arrow_schema(MANIFEST_SCHEMA)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = get_encoder().encode(batch["text"])
        return np.insert(ids, offsets[1:], end_id), np.column_stack(
            [batch["id_key"], np.diff(offsets) + 1]
        )

    def write_shard(batches: Batches) -> Batches:
        slices = slice_batches(batches)
        if (first := next(slices, None)) is None:
            return
        shard = first["shard"][0].as_py()
        with shards.atomic_file(
            folder, file_name := f"tokens-{shard:05d}.planes"
        ) as stream:
            totals = _write_file(
                stream, map(encode_batch, chain([first], slices)), layout
            )
        yield pa.record_batch(
            [[value] for value in (shard, file_name, *totals)], manifest_schema
        )

    rows = documents.select(*row_key(), sanitize_text().alias("text"))
    bounds = shards.compute_shard_bounds(
        rows, F.octet_length("text"), shard_bytes, max_shards
    )
    manifest_df = shards.range_partition_and_sort(rows, bounds).mapInArrow(
        write_shard, MANIFEST_SCHEMA
    )
    # There is one row per shard, so this unpartitioned window sees at most max_shards rows.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.commit_manifest(manifest_df.withColumn("start", start), target)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` per document. ``start`` is the global token offset; ``ids`` is packed."""
    folder = as_uri(spark, path)

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, file_start in files:
            with shards.open_file(folder, file_name) as stream:
                reader, offset = PlaneFileReader(stream), 0
                for id_key, count in reader.documents.tolist():
                    yield id_key, file_start + offset, count, reader.read(
                        offset, offset + count
                    ).tobytes()
                    offset += count

    manifest_df = shards.repartition_by_shard(
        shards.read_manifest(spark, path, f"{MANIFEST_SCHEMA}, start bigint")
    )
    tokens_df = map_rows(
        manifest_df.select("file", "start"),
        read_files,
        "id_key bigint, start bigint, n_tokens bigint, ids binary",
    )
    return tokens_df.select(
        id_from_row_key().alias("doc_id"), "start", "n_tokens", "ids"
    )


class PlaneFileReader:
    """Random-access reader for one file's ids via its chunk index, for example for a training data loader."""

    def __init__(self, stream: pa.NativeFile):
        footer_offset = stream.size() - struct.calcsize(FOOTER_FORMAT)
        footer = stream.read_at(struct.calcsize(FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("Not a whole file of token planes")
        plane_bits, block_ids, self.n_tokens, n_documents, index_offset, _ = (
            struct.unpack(FOOTER_FORMAT, footer)
        )
        indexes = np.frombuffer(
            stream.read_at(footer_offset - index_offset, index_offset), "<i8"
        )
        self.frames, documents = np.split(indexes, [len(indexes) - 2 * n_documents])
        self.documents = documents.reshape(-1, 2)
        self.stream = stream
        self.layout = PlaneLayout(plane_bits, block_ids)
        self._last_block: tuple[int, np.ndarray] = (-1, np.empty(0, ID_TYPE))

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.n_tokens:
            raise IndexError(f"No ids {start} to {end} in a file of {self.n_tokens}")
        block_size = self.layout.block_ids
        block_starts = range(start - start % block_size, end, block_size)
        return np.concatenate(
            [
                self._block(pos // block_size)[max(start - pos, 0) : end - pos]
                for pos in block_starts
            ]
        )

    def _block(self, block_index: int) -> np.ndarray:
        if self._last_block[0] != block_index:
            layout = self.layout
            frame_offsets = self.frames[
                block_index * layout.planes : (block_index + 1) * layout.planes + 1
            ]
            frames = map(self.stream.read_at, np.diff(frame_offsets), frame_offsets)
            planes = np.stack(
                [
                    np.frombuffer(zstandard.decompress(frame), np.uint8)
                    for frame in frames
                ]
            )
            count = min(
                layout.block_ids, self.n_tokens - block_index * layout.block_ids
            )
            self._last_block = block_index, layout.from_planes(planes, count)
        return self._last_block[1]


def _write_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    layout: PlaneLayout,
) -> tuple:
    """Write batches of ids and their document index rows; return the document, token and byte counts."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frame_offsets = [0]
    documents = []
    buffer = np.empty(0, ID_TYPE)

    def write_block(block: np.ndarray) -> None:
        for plane in layout.to_planes(block):
            frame_offsets.append(
                frame_offsets[-1] + stream.write(compressor.compress(plane.tobytes()))
            )

    for ids, index_rows in batches:
        documents.append(index_rows)
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= layout.block_ids:
            block, buffer = np.split(buffer, [layout.block_ids])
            write_block(block)
    if len(buffer):
        write_block(buffer)

    doc_index = np.concatenate(documents)
    n_tokens = int(doc_index[:, 1].sum())
    stream.write(
        np.concatenate([frame_offsets, doc_index.ravel()]).astype("<i8").tobytes()
    )
    stream.write(
        struct.pack(
            FOOTER_FORMAT,
            layout.plane_bits,
            layout.block_ids,
            n_tokens,
            len(doc_index),
            frame_offsets[-1],
            MAGIC,
        )
    )
    return len(doc_index), n_tokens, stream.tell()
