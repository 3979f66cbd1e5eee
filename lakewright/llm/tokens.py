"""Shared utilities for tokenization jobs: vocabulary files, packed ids and a cache of encoded pieces.

Ids are passed between steps *packed*: one binary value of little-endian unsigned 32-bit integers per document.
"""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.llm.batches import to_list_array, hash_texts, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 1024 * 1024


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Pack a flat array of ids into one binary value per document."""
    return [
        ids[start:end].astype(ID_TYPE, copy=False).tobytes()
        for start, end in pairwise(offsets)
    ]


class CachedPieceEncoder:
    """Encodes texts that are pre-split into independent pieces, caching the ids of each distinct piece.

    ``encode_new`` takes a list of pieces and returns their flat ids and the id count per piece. When the cache exceeds
    ``capacity`` bytes, it evicts all pieces outside the current batch. Eviction affects performance, never results.
    """

    def __init__(
        self,
        encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        capacity: int = CACHE_BYTES,
    ):
        self.encode_new = encode_new
        self.capacity = capacity
        self.pieces = pa.array([None], pa.string())
        self.ids = pa.array([[]], pa.list_(pa.uint32()))
        # Sorted piece hashes and each one's index in self.pieces. The initial null piece is a sentinel that never matches.
        self.hashes = np.zeros(1, np.uint64)
        self.places = np.zeros(1, int)

    def encode(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat pieces with per-text offsets into flat ids with per-text offsets."""
        dict_array = pieces.cast(pa.string()).dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets]

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        hashes = hash_texts(distinct_pieces)
        order = np.argsort(hashes)
        hashes = hashes[order]
        pieces = distinct_pieces.take(order)
        ranks = np.searchsorted(self.hashes, hashes)
        cache_indices = self.places.take(ranks, mode="clip")

        is_new = (
            pc.not_equal(self.pieces.take(cache_indices), pieces)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        if len(new_pieces := pieces.filter(is_new)):
            ids, counts = self.encode_new(
                new_pieces.to_numpy(zero_copy_only=False).tolist()
            )
            cache_indices[is_new] = len(self.pieces) + np.arange(len(new_pieces))
            self.pieces = pa.concat_arrays([self.pieces, new_pieces])
            self.ids = pa.concat_arrays(
                [self.ids, to_list_array(ids, lengths_to_offsets(counts))]
            )
            self.hashes = np.insert(self.hashes, ranks[is_new], hashes[is_new])
            self.places = np.insert(self.places, ranks[is_new], cache_indices[is_new])

        cache_indices[order] = cache_indices.copy()
        piece_ids = self.ids.take(cache_indices)
        cache_bytes = sum(
            array.nbytes for array in (self.pieces, self.ids, self.hashes, self.places)
        )
        if len(piece_ids) and cache_bytes > self.capacity:
            self.pieces, self.ids, self.hashes, self.places = (
                distinct_pieces,
                piece_ids,
                hashes,
                order,
            )
        return piece_ids
