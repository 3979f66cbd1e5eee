"""Tests that cross-entropy differences match brute-force n-gram models and rank in-domain text first."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.llm.cross_entropy import NGramSettings, cross_entropy_difference
from lakewright.llm.exchanges import MAX_FAN_OUT, Exchange, pair_keys
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import collect_rows


@pytest.mark.parametrize("order, size", [(1, 1_000), (2, 1_000), (3, 20)])
def test_token_scores_match_brute_force(spark, order, size):
    documents = EDGE_CASE_ROWS + [
        (100 + n, generate_text(100 + n, 80)) for n in range(12)
    ]
    labeled = [
        (doc_id, text, doc_id is not None and doc_id % 2 == 1)
        for doc_id, text in documents
    ]
    counts = Counter(
        word
        for _, text, in_target in labeled
        if in_target
        for word in brute_force.words((text or "").lower())
    )
    vocabularies = (
        {word for word, count in counts.items() if count >= min_count}
        for min_count in range(2, 999)
    )
    vocabulary = next(words for words in vocabularies if len(words) <= size)

    settings = NGramSettings(
        order, min_count=min(counts[word] for word in vocabulary), prior_weight=3.0
    )
    scores_df = cross_entropy_difference(
        make_corpus_df(spark, documents),
        F.pmod("doc_id", 2) == 1,
        settings,
        per_token=True,
    )
    actual = sorted(
        collect_rows(scores_df, "doc_id", "token_scores", "score"),
        key=lambda row: (str(row[0]), sum(row[1])),
    )
    expected = zip(
        (doc_id for doc_id, _ in documents),
        brute_force.loss_differences(labeled, order, vocabulary, 3.0),
    )
    for row, (doc_id, losses) in zip(
        actual,
        sorted(expected, key=lambda row: (str(row[0]), sum(row[1]))),
        strict=True,
    ):
        assert row == (
            doc_id,
            pytest.approx(losses),
            pytest.approx(sum(losses) / len(losses)),
        )


def test_scores_are_independent_of_max_fan_out(spark):
    documents_df = make_corpus_df(
        spark, [(n, generate_text(n, n % 90)) for n in range(200)]
    ).repartition(9)
    direct_df, relayed_df = (
        cross_entropy_difference(documents_df, F.col("doc_id") < 70, max_fan_out=n)
        for n in (99, 2)
    )
    assert dict(collect_rows(relayed_df, "doc_id", "score")) == pytest.approx(
        dict(collect_rows(direct_df, "doc_id", "score"))
    )


@pytest.mark.parametrize("owners", [100, 10**4, 10**8])
def test_requests_per_block_do_not_grow_with_corpus_size(owners):
    exchange = Exchange(1, 1, 2 * owners, owners)
    keys = np.arange(50_000)[None]
    assert (
        exchange.owners >= owners
        and len(exchange.requests(0, keys, keys)) == 100 <= MAX_FAN_OUT
    )


def test_rare_target_word_count_is_exact_in_large_vocabulary(spark):
    n_texts, n_words = 2_200, 1_000
    words = F.transform(
        F.sequence(F.lit(1), F.lit(n_words)),
        lambda n: F.hex(F.col("id") % n_texts * n_words + n),
    )
    duplicated_df = spark.range(2 * n_texts).select(
        F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text")
    )
    documents_df = duplicated_df.union(
        make_corpus_df(spark, [(-1, "ff"), (-2, "junk")]).select("doc_id", "text")
    )
    scores_df = cross_entropy_difference(
        documents_df, F.col("doc_id") >= 0, NGramSettings(order=1)
    ).filter("doc_id < 0")

    def entropy(count: int) -> float:
        observations = 2 * n_texts * (n_words + 1) + n_texts * n_words + 2
        return (
            math.log2(observations)
            - (math.log2(count + 1) + math.log2(2 * n_texts + 1)) / 2
        )

    assert dict(collect_rows(scores_df, "doc_id", "target_entropy")) == pytest.approx(
        {-1: entropy(2), -2: entropy(0)}
    )


def test_ngram_keys_do_not_collide_for_large_ids():
    keys = pair_keys(np.array([1, 1 + 2**32, 1, 1]), np.array([5, 5, 2**32 - 1, 5]))
    assert len(set(keys[:3])) == 3 and keys[0] == keys[3]


def test_blank_texts_are_scored_on_eos_token_only(spark):
    scores_df = cross_entropy_difference(
        make_corpus_df(spark, [(1, None), (2, " ")]), F.lit(True)
    )
    assert collect_rows(scores_df, "n_tokens", "score") == [(1, 0)] * 2


def test_unlabeled_in_domain_text_scores_lowest(spark):
    def sort_words(text: str) -> str:
        return " ".join(sorted(text.split()))

    documents = [
        (n, sort_words(generate_text(n, 300)) if n < 30 else generate_text(n, 300))
        for n in range(90)
    ]
    scores = dict(
        collect_rows(
            cross_entropy_difference(
                make_corpus_df(spark, documents), F.col("doc_id") < 20
            ),
            "doc_id",
            "score",
        )
    )
    assert max(scores[n] for n in range(20, 30)) < min(scores[n] for n in range(30, 90))


@pytest.mark.parametrize("documents", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_are_zero_without_target_documents(spark, documents):
    assert collect_rows(
        cross_entropy_difference(make_corpus_df(spark, documents), F.lit(False)),
        "score",
    ) == [(0,)] * len(documents)
