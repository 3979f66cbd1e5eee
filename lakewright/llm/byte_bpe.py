"""Byte-level byte-pair encoding (BPE) and decoding using a token ranks file.

A regex pre-tokenizes each text into pieces. Each piece starts as single bytes, and the adjacent pair that forms the
lowest-ranked token is merged repeatedly, leftmost first, until no pair forms a token. A segment tree over the byte
positions keeps the next pair to merge at its root, so a piece of n bytes takes O(n log n) steps in the worst case.
"""

import base64
import sys
from collections.abc import Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
)
from lakewright.llm.corpus import sanitize_text
from lakewright.llm.tokens import ID_TYPE, CachedPieceEncoder, pack_ids

# Pre-tokenization pattern for GPT-2-style vocabularies: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_PAIR = 2**62

_UNICODE_PROPERTY_PATTERN = r"\\[pP]\{[^}]+\}"


def encode_documents(
    documents: DataFrame,
    ranks_path: Path | str,
    pattern: str = SPLIT_PATTERN,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids)``. Null or empty text has no ids; there are no special tokens.

    ``ranks_path`` has one line per token: its base64-encoded bytes and its rank, which is also its id. ``ids`` is an
    array, or binary little-endian 32-bit integers if ``packed`` is set. ``round_trip`` adds a ``decoded`` column with
    the bytes the ids decode to, so a job can verify in the same pass that the encoding is lossless.
    """
    pre_tokenizer = PreTokenizer(pattern)
    get_codec = cache_per_worker(
        documents.sparkSession,
        lambda ranks: BpeCodec(ranks, pre_tokenizer),
        read_ranks(ranks_path),
    )

    def encode(batch: pa.RecordBatch) -> list:
        ids, offsets = get_codec().encode(batch["text"].to_pylist())
        ids_column = (
            pack_ids(ids, offsets)
            if packed
            else to_list_array(ids.astype(np.int32), offsets)
        )
        columns = [batch["doc_id"], np.diff(offsets).astype(np.int64), ids_column]
        return [*columns, get_codec().decode(ids, offsets)] if round_trip else columns

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_slices(
        texts, encode, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(encoded: DataFrame, ranks_path: Path | str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, decoded)``. The decoded bytes may not be valid UTF-8.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    get_codec = cache_per_worker(encoded.sparkSession, BpeCodec, read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return get_codec().decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)

    return encoded.select("doc_id", decode("ids").alias("decoded"))


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file. All 256 single bytes must be tokens."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"Not every byte is a token in {path}")
    return ranks


class PreTokenizer:
    """Splits texts into regex matches, consistently with tiktoken.

    The ``regex`` package may use a different Unicode version and so disagree on which characters are letters or
    numbers. The few texts containing such characters fall back to a slower pattern that lists the exceptions.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self.usual = regex.compile(pattern)
        if self.usual.groups:
            raise ValueError("The split pattern must not have capturing groups")
        mismatched_ranges = {
            name: ranges
            for name in regex.findall(_UNICODE_PROPERTY_PATTERN, pattern)
            if (ranges := _find_mismatched_unicode_ranges(name))
        }
        corrected_classes = {
            name: f"[{name}~~[{ranges}]]" for name, ranges in mismatched_ranges.items()
        }
        exact_pattern = regex.sub(
            _UNICODE_PROPERTY_PATTERN,
            lambda match: corrected_classes.get(match[0], match[0]),
            pattern,
        )
        self.exact = regex.compile(exact_pattern, regex.VERSION1)
        self.disputed = (
            "|".join(f"[{ranges}]" for ranges in mismatched_ranges.values()) or r"\A\z"
        )

    def split(self, texts: list[str]) -> list[pa.Array]:
        """Split each text into pieces."""
        mismatch_flags = pc.match_substring_regex(
            pa.array(texts, pa.string()), self.disputed
        ).to_pylist()
        pieces_per_text = (
            (self.exact if has_mismatch else self.usual).findall(text)
            for text, has_mismatch in zip(texts, mismatch_flags)
        )
        return [pa.array(pieces, pa.string()) for pieces in pieces_per_text]


@cache
def _find_mismatched_unicode_ranges(character_class: str) -> str:
    """Return the characters on which tiktoken and ``regex`` disagree for a character class, as regex ranges."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class",
        pat_str=character_class,
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    tiktoken_matches = bytes(matcher.encode_ordinary(all_chars)).decode()
    regex_matches = regex.findall(character_class, all_chars)
    code_points = np.array(
        sorted(map(ord, set(tiktoken_matches) ^ set(regex_matches))), int
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


class BpeCodec:
    """Encodes and decodes batches of text within one worker. Encoding requires a ``pre_tokenizer``."""

    def __init__(
        self, ranks: Mapping[bytes, int], pre_tokenizer: PreTokenizer | None = None
    ):
        self.ranks, self.splitter = ranks, pre_tokenizer
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self.memo = CachedPieceEncoder(self._encode_pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat array of token ids and the per-text offsets."""
        pieces_per_text = self.splitter.split(texts)
        return self.memo.encode(
            pa.concat_arrays(pieces_per_text),
            lengths_to_offsets([len(pieces) for pieces in pieces_per_text]),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each text's token ids to bytes."""
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        return pc.binary_join(to_list_array(tokens, offsets), b"")

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_piece = [merge_piece(piece.encode(), self.ranks) for piece in pieces]
        return np.fromiter(chain.from_iterable(ids_per_piece), ID_TYPE), np.fromiter(
            map(len, ids_per_piece), int
        )


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids. A piece that is already a token is not split.

    The current parts form a doubly linked list indexed by start position. Leaf ``size + pos`` of the segment tree holds
    ``rank * size + pos`` for the pair starting at ``pos``, and each internal node holds the minimum of its children,
    so the root identifies the leftmost lowest-ranked pair. Each merge updates three leaves.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    tree = [NO_PAIR] * (2 * size + 2)
    for pos in range(size - 1):
        if (rank := get_rank(piece[pos : pos + 2])) is not None:
            tree[size + pos] = rank * size + pos
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_leaf(pos: int, rank: int | None) -> None:
        node = size + pos
        min_key = NO_PAIR if rank is None else rank * size + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] != NO_PAIR:
        pos = tree[1] % size
        right_pos = next_pos[pos]
        end = next_pos[pos] = next_pos[right_pos]
        prev_pos[end] = pos
        update_leaf(right_pos, None)
        if pos:
            update_leaf(prev_pos[pos], get_rank(piece[prev_pos[pos] : end]))
        update_leaf(pos, get_rank(piece[pos : next_pos[end]]) if end < size else None)

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids
