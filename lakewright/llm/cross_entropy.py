"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are trained: a target model on the target documents and a background model on all documents.
They share the same vocabulary, order and smoothing, and the background counts are scaled to the target's size. A
document's score is the per-token mean of the target model's loss minus the background model's loss.

The vocabulary and counts grow with the corpus, so they are never broadcast or collected. The corpus is materialized in
blocks, each with its own local word ids. A block sends its distinct words and local counts to the owners of those keys;
see :mod:`lakewright.llm.exchanges`. Each owner aggregates the counts and responds with global ids. The block then sends
its distinct n-grams of ids in the same way, and uses the returned global counts to score its tokens.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import is_true
from lakewright.llm.batches import (
    arrow_schema,
    to_list_array,
    hash_words,
    map_rows,
    map_slices,
    lengths_to_offsets,
    positions_within_lists,
    split_words,
)
from lakewright.llm.corpus import id_from_row_key, row_key, sanitize_text
from lakewright.llm.exchanges import MAX_FAN_OUT, MESSAGE_SCHEMA, Exchange, pack, unpack
from lakewright.llm.scratch import store
from lakewright.plans.parallelism import task_count

# An n-gram is a column of ids, padded with leading zeros. Id 0 is unused, so n-grams of different orders never collide.
START, END, UNKNOWN, FIRST_WORD = 1, 2, 3, 4
N_GRAMS_PER_OWNER = 2_000_000
WORDS_PER_OWNER = 1_000_000
SCORES_SCHEMA = "id_key bigint, n_tokens bigint, target_entropy double, background_entropy double, score double"


@dataclass(frozen=True)
class NGramSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains the words that occur at least ``min_count`` times in the target. Out-of-vocabulary words are
    counted and scored as the unknown token. The unigram model uses add-one smoothing, and each higher order adds
    ``prior_weight`` pseudo-counts distributed according to the next lower order (Dirichlet smoothing).
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 200.0

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 3 and self.prior_weight > 0):
            raise ValueError("The order is 1 to 3, and the prior weight positive")


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    settings: NGramSettings = NGramSettings(),
    *,
    per_token: bool = False,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, target_entropy, background_entropy, score)`` per row, in bits per token.

    A lower ``score`` means the text is more similar to the rows where ``in_target`` is true. ``per_token`` adds
    ``token_scores``, the per-token loss differences that average to ``score``. Scoring is leave-one-out: a row's own
    n-grams are excluded from both models, so target rows have no advantage. Duplicates of the row are not excluded.

    Tokens are the lowercased words split on ASCII whitespace, plus an end token; null or empty text has only the end
    token. With no target rows, both models are uniform and every score is 0. ``max_fan_out`` only affects the plan.
    """
    spark = documents.sparkSession
    texts = documents.select(
        row_key()[0],
        is_true(in_target).alias("in_target"),
        sanitize_text().alias("text"),
    )
    blocks = store(
        _build_token_blocks(texts).withColumn(
            "sender", F.monotonically_increasing_id()
        ),
        "token-blocks",
    )
    block_stats = blocks.agg(
        F.count("*"), F.sum("distinct_words"), F.sum("target_tokens"), F.sum("tokens")
    ).first()
    num_senders, num_word_lookups, *token_totals = (total or 0 for total in block_stats)

    def create_exchange(key_rows: int, count_rows: int, min_owners: float) -> Exchange:
        return Exchange(
            key_rows,
            count_rows,
            num_senders,
            max(math.ceil(min_owners), task_count(spark)),
            max_fan_out,
        )

    word_ids = _assign_global_word_ids(
        blocks,
        settings.min_count,
        create_exchange(1, 1, num_word_lookups / WORDS_PER_OWNER),
    )
    n_gram_exchange = create_exchange(
        settings.order, 2, token_totals[1] * settings.order / N_GRAMS_PER_OWNER
    )
    vocab_size = (word_ids.agg(F.sum("tally")).first()[0] or 0) + len((END, UNKNOWN))
    schema = (
        f"{SCORES_SCHEMA}, token_scores array<double>" if per_token else SCORES_SCHEMA
    )
    message_schema = arrow_schema(MESSAGE_SCHEMA)
    output_schema = arrow_schema(schema)

    def build_requests(block_table: pa.Table, id_mapping: pa.Table) -> pa.Table:
        block = _NGramBlock(block_table, id_mapping, settings.order)
        return pa.table(
            list(
                zip(
                    *n_gram_exchange.requests(
                        id_mapping["sender"][0].as_py(), block.distinct, block.counts()
                    )
                )
            ),
            message_schema,
        )

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NGramBlock(
            block_table,
            responses.filter(pc.is_null(responses["owner"])),
            settings.order,
        )
        counts = n_gram_exchange.answers_to(
            block.distinct, responses.filter(pc.is_valid(responses["owner"]))
        )
        losses = block.losses(
            counts, np.array(token_totals), vocab_size, settings.prior_weight
        )
        offsets = lengths_to_offsets(block.n_tokens)
        target_entropy, background_entropy = (
            np.add.reduceat(losses, offsets[:-1], axis=1) / block.n_tokens
        )
        per_token_columns = (
            [to_list_array(losses[0] - losses[1], offsets)] if per_token else []
        )
        return pa.table(
            [
                block.id_keys,
                block.n_tokens,
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
                *per_token_columns,
            ],
            output_schema,
        )

    blocks_by_sender = blocks.select("sender", "documents", "ids").groupBy("sender")
    requests = blocks_by_sender.cogroup(word_ids.groupBy("sender")).applyInArrow(
        build_requests, MESSAGE_SCHEMA
    )
    responses = n_gram_exchange.answered(
        requests, lambda counts, _: (counts, 0)
    ).unionByName(word_ids)
    scores = blocks_by_sender.cogroup(responses.groupBy("sender")).applyInArrow(
        score_block, schema
    )
    return scores.select(id_from_row_key().alias("doc_id"), *scores.columns[1:])


def _build_token_blocks(texts: DataFrame) -> DataFrame:
    """Encode each slice of texts as one row, with each text's block-local ``ids`` wrapped in START and END.

    ``words`` holds each word's hash and its count in the block's target rows, ordered by local id.
    """

    def encode_block(batch: pa.RecordBatch) -> list:
        words, offsets = split_words(pc.utf8_lower(batch["text"]))
        hashes, word_indices = hash_words(words)
        local_ids = np.insert(
            FIRST_WORD + word_indices,
            np.repeat(offsets, 2)[1:-1],
            np.tile([START, END], len(batch)),
        )
        n_tokens = np.diff(offsets) + 1
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)
        target_counts = np.bincount(
            word_indices[np.repeat(in_target, n_tokens - 1)], minlength=len(hashes)
        )
        packed = map(
            pack,
            (
                [batch["id_key"].to_numpy(), n_tokens, in_target],
                [local_ids],
                [hashes.view("i8"), target_counts],
            ),
        )
        return [
            [value]
            for value in (
                *packed,
                n_tokens[in_target].sum(),
                n_tokens.sum(),
                len(hashes),
            )
        ]

    schema = "documents binary, ids binary, words binary, target_tokens bigint, tokens bigint, distinct_words bigint"
    return map_slices(texts, encode_block, schema)


def _assign_global_word_ids(
    blocks: DataFrame, min_count: int, exchange: Exchange
) -> DataFrame:
    """Materialize one message per block, with a null ``owner``, that maps the block's local ids to global ids.

    The ``tally`` column sums to the number of words in the vocabulary.
    """
    message_schema = arrow_schema(MESSAGE_SCHEMA)

    def build_requests(rows):
        for sender, words in rows:
            yield from exchange.requests(sender, *np.split(unpack(words, 2), 2))

    def assign_ids(counts: np.ndarray, owner: int) -> tuple[np.ndarray, int]:
        in_vocab = counts >= max(min_count, 1)
        return (
            np.where(
                in_vocab,
                FIRST_WORD + (np.cumsum(in_vocab) - 1) * exchange.owners + owner,
                UNKNOWN,
            ),
            in_vocab.sum(),
        )

    def build_id_mapping(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (global_ids,) = exchange.answers_to(
            unpack(block_table["words"][0].as_py(), 2)[:1], responses
        )
        packed_ids = pack(
            [np.concatenate([[UNKNOWN, START, END, UNKNOWN], global_ids])]
        )
        return pa.table(
            [
                block_table["sender"],
                [None],
                [packed_ids],
                [sum(responses["tally"].to_pylist())],
            ],
            message_schema,
        )

    words = blocks.select("sender", "words")
    responses = exchange.answered(
        map_rows(words, build_requests, MESSAGE_SCHEMA), assign_ids
    )
    return store(
        words.groupBy("sender")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(build_id_mapping, MESSAGE_SCHEMA),
        "word-ids",
    )


class _NGramBlock:
    """The n-grams of one block. Count arrays have one row for the target model and one for the background model."""

    def __init__(self, block_table: pa.Table, word_ids: pa.Table, order: int):
        self.id_keys, self.n_tokens, in_target = unpack(
            block_table["documents"][0].as_py(), 3
        )
        self.document = np.repeat(
            np.arange(len(in_target), dtype=np.int32), self.n_tokens + 1
        )
        self.member = np.stack([in_target, np.ones_like(in_target)]).astype(bool)[
            :, self.document
        ]
        self.position = positions_within_lists(self.n_tokens + 1)
        global_ids, index_by_local_id = np.unique(
            unpack(word_ids["numbers"][0].as_py(), 1)[0], return_inverse=True
        )
        tokens = index_by_local_id[unpack(block_table["ids"][0].as_py(), 1)[0]]

        # Per order, each n-gram's end position and index into ``distinct``. An n-gram is its prefix plus one token.
        self.orders = [(np.arange(len(tokens)), tokens)]
        distinct = [global_ids[None]]
        prefix_indices = tokens.copy()
        for context_length in range(1, order):
            ends = np.flatnonzero(self.position >= context_length)
            unique_keys, indices = np.unique(
                prefix_indices[ends - 1] * len(global_ids) + tokens[ends],
                return_inverse=True,
            )
            self.orders.append(
                (ends, indices + sum(n_grams.shape[1] for n_grams in distinct))
            )
            distinct.append(
                np.vstack(
                    [
                        distinct[-1][:, unique_keys // len(global_ids)],
                        global_ids[unique_keys % len(global_ids)],
                    ]
                )
            )
            prefix_indices[ends] = indices
        self.distinct = np.hstack(
            [
                np.pad(n_grams, ((order - len(n_grams), 0), (0, 0)))
                for n_grams in distinct
            ]
        )
        self.size = self.distinct.shape[1]

    def counts(self) -> np.ndarray:
        """Count the occurrences of each ``distinct`` n-gram in this block."""
        ends, indices = map(np.concatenate, zip(*self.orders))
        return np.stack(
            [
                np.bincount(indices[mask[ends]], minlength=self.size)
                for mask in self.member
            ]
        )

    def losses(
        self,
        counts: np.ndarray,
        token_totals: np.ndarray,
        vocab_size: int,
        prior_weight: float,
    ) -> np.ndarray:
        """Compute each model's loss in bits for every token except START, given the global n-gram ``counts``."""
        training_sizes = (
            token_totals[:, None] - self.member * self.n_tokens[self.document]
        )
        doc_counts_by_order = [
            self._own_counts(ends, indices) for ends, indices in self.orders
        ]

        def compute_loss(model: int) -> np.ndarray:
            scale = training_sizes[0] / np.maximum(training_sizes[model], 1)
            probability = None
            lower_order_counts = None
            for (ends, indices), doc_counts in zip(self.orders, doc_counts_by_order):
                scaled_counts = np.zeros(len(scale))
                scaled_counts[ends] = (
                    counts[model, indices] - doc_counts * self.member[model, ends]
                ) * scale[ends]
                if lower_order_counts is None:
                    probability = (scaled_counts + 1) / (training_sizes[0] + vocab_size)
                else:
                    denominator = lower_order_counts[ends - 1] + prior_weight
                    probability[ends] = (
                        scaled_counts[ends] + prior_weight * probability[ends]
                    ) / denominator
                lower_order_counts = scaled_counts
            return -np.log2(probability[self.position > 0])

        return np.stack([compute_loss(0), compute_loss(1)])

    def _own_counts(self, ends: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """For each n-gram occurrence, count how often that n-gram appears in the same document."""
        pair_keys = self.document[ends].astype(np.int64) * self.size + indices
        _, inverse, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]
