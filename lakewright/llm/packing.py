"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Only the histogram of piece lengths is collected to the driver, with at most one row per possible length.
:mod:`lakewright.llm.configurations` uses it to plan how many sequences get each combination of lengths. The pieces of
each length are then ranked on the cluster, and each piece's sequence and offset are computed from its rank. Packing is
therefore global across the corpus, and the result does not depend on the input partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.collections import typed_literal
from lakewright.llm.batches import (
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    positions_within_lists,
)
from lakewright.llm.configurations import Configuration, plan_sequences
from lakewright.llm.corpus import sanitize_text
from lakewright.llm.encoders import TextEncoder, WordEncoder
from lakewright.llm.scratch import store
from lakewright.llm.tokens import pack_ids

SEQUENCE_CAPACITY = 4096
# Pieces are ranked in roughly this many evenly sized buckets, so a very common length does not become a hot key.
NUM_BUCKETS = 16_384
# A run assigns the pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive sequences starting at
# ``first_sequence``. Every sequence gets ``each`` contiguous pieces, starting at ``first_offset``.
RUN_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "each",
    "first_offset",
]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with binary-packed ``ids``. Only a document's last piece can be
    shorter, and ``start`` is the piece's token offset in the document. A null or empty text yields one piece containing
    only ``end_id``. See :func:`~lakewright.llm.token_planes.write_token_planes` for ``by_word``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, WordEncoder if by_word else TextEncoder, tokenizer_json
    )

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = get_encoder().encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = positions_within_lists(piece_counts)
        lengths = np.minimum(token_counts[doc_index] - piece_index * capacity, capacity)
        packed_ids = pack_ids(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
        )
        return [
            batch["doc_id"].take(doc_index),
            piece_index.astype(np.int32),
            piece_index * capacity,
            lengths,
            packed_ids,
        ]

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_slices(
        texts,
        tokenize_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``, preserving all rows and columns.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are ordered by a hash of
    the whole row, which also randomizes document order, and duplicate rows each get their own slot. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rows = pieces.select(
        F.struct("*").alias("row"),
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
    )
    hashed = store(
        rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("row"), 1)), "pieces"
    )
    clipped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    histogram = dict(hashed.groupBy(clipped_length).count().collect())
    run_array = np.array(
        list(_generate_runs(plan_sequences(histogram, capacity))), np.int64
    ).reshape(-1, len(RUN_COLUMNS))
    runs = pieces.sparkSession.createDataFrame(pa.table(list(run_array.T), RUN_COLUMNS))

    # Buckets are hash ranges. There are at most NUM_BUCKETS + capacity, and each run boundary adds one row to the join.
    total_pieces = max(sum(histogram.values()), 1)
    buckets_per_length = typed_literal(
        [
            -(-histogram.get(length, 0) * NUM_BUCKETS // total_pieces)
            for length in range(capacity + 1)
        ],
        "array<int>",
    )
    bucketed = hashed.withColumn(
        "part",
        F.shiftright(
            F.shiftright("draw", 31) * buckets_per_length[F.col("length")], 32
        ),
    )
    bucket_start_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    buckets = (
        bucketed.groupBy("length", "part")
        .count()
        .withColumn("before", bucket_start_rank)
    )
    overlaps_run = (F.col("first_rank") < F.col("before") + F.col("count")) & (
        F.col("before") < F.col("end_rank")
    )
    bucket_runs = store(
        buckets.join(F.broadcast(runs), "length").filter(overlaps_run), "planned-slots"
    )

    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("draw")) - 1
    )
    slot = F.col("slot")
    return (
        bucketed.withColumn("within_part", rank_in_bucket)
        .join(F.broadcast(bucket_runs), ["length", "part"])
        .withColumn(
            "slot", F.col("before") + F.col("within_part") - F.col("first_rank")
        )
        .filter((slot >= 0) & (slot < F.col("end_rank") - F.col("first_rank")))
        .select(
            F.col("row")
            .withField("sequence_id", F.col("first_sequence") + F.expr("slot div each"))
            .withField(
                "offset", F.col("first_offset") + slot % F.col("each") * F.col("length")
            )
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_pieces` into ``(sequence_id, n_tokens, ids, doc_ids, offsets)``.

    ``ids`` are binary-packed and unpadded. ``doc_ids`` and ``offsets`` let a trainer mask cross-document attention.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"),
    )
    return sequences.withColumns(
        {"doc_ids": F.col("pieces.doc_id"), "offsets": F.col("pieces.offset")}
    ).drop("pieces")


def _generate_runs(plan: Mapping[Configuration, int]) -> Iterator[tuple]:
    """Yield one row of ``RUN_COLUMNS`` for each distinct length in each configuration."""
    next_rank, sequence_id = Counter(), 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_sequences * per_sequence, sequence_id, per_sequence, offset
            next_rank[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences
