"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

In each round, every shingle is hashed to one of the sketch's t bins, and each bin keeps the minimum value from the
first round that fills it. A set terminates early once all its bins are filled, so a large set needs one round instead
of t hash functions. After t rounds, round t + i assigns all shingles to bin i, so even one shingle fills every bin.

Two sketches match in a bin with probability equal to the Jaccard index of their sets, and the number of matching bins
satisfies the same Chernoff bounds as with t independent MinHash functions.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.llm.batches import (
    hash_words,
    lengths_to_offsets,
    positions_within_lists,
    splitmix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max
# A bin's value packs the round index into the high bits and this many hash bits into the low bits.
VALUE_BITS = 48
PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard index of their sets of ``words``-word shingles is at least ``threshold``.

    A matching pair shares no LSH bucket with a probability of about ``(1 - threshold ** band_bins) ** bands``. With the
    default bands, this false negative rate is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_bins: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_bins) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles and bands need a positive size, and the threshold lies above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that comparisons at the threshold are exact."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`exact_shingles` of each text as sorted 64-bit hashes, along with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes, word_indices = hash_words(words)
    return distinct_shingles(hashes[word_indices], offsets, width)


def distinct_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as :func:`hashed_shingles` from words that are already hashed."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = np.repeat(offsets[:-1], counts) + positions_within_lists(counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        shingles = splitmix64(
            shingles
            ^ (word_hashes.take(starts + shift, mode="clip") * (starts + shift < ends))
        )

    shingle_offsets = lengths_to_offsets(counts)
    for start, end in pairwise(shingle_offsets):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[shingle_offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[shingle_offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return one signature of ``num_bins`` values per shingle set. Only an empty set has empty bins."""
    signatures = np.full((len(offsets) - 1, num_bins), EMPTY_BIN)
    active_sets = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[active_sets]
    for round_index in range(2 * num_bins):
        if not len(active_sets):
            break
        hashes = splitmix64(shingles, round_index)
        bin_indices = (
            (hashes % num_bins).astype(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = np.uint64(round_index << VALUE_BITS) | (hashes >> (64 - VALUE_BITS))
        np.minimum.at(
            signatures.ravel(),
            np.repeat(active_sets * num_bins, sizes) + bin_indices,
            values,
        )
        has_empty_bin = (signatures[active_sets] == EMPTY_BIN).any(axis=1)
        shingles = shingles[np.repeat(has_empty_bin, sizes)]
        active_sets = active_sets[has_empty_bin]
        sizes = sizes[has_empty_bin]
    return signatures


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per band of adjacent bins for each signature."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = splitmix64(keys ^ banded[:, :, row])
    return keys.view(np.int64)


def parity_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap per set, as 64-bit words in which each shingle flips one bit, along with per-set offsets.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference. The word
    count is a power of two, so the bound still holds when the longer bitmap is XOR-folded to the length of the shorter.
    """
    sizes = np.diff(offsets)
    word_counts = 1 << np.ceil(
        np.log2(np.maximum(sizes * PARITY_BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    bitmap_offsets = lengths_to_offsets(word_counts)
    word_indices = np.repeat(bitmap_offsets[:-1], sizes) + (
        (shingles >> 6).astype(np.int64) & np.repeat(word_counts - 1, sizes)
    )
    bitmaps = np.zeros(bitmap_offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return bitmaps, bitmap_offsets
