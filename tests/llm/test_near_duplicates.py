"""Tests that MinHash estimates Jaccard similarity and that near-duplicate groups match a brute-force comparison."""

import random

import numpy as np
import pytest

from lakewright.llm import crowds, near_duplicates
from lakewright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from lakewright.llm.sketches import EMPTY_BIN, minhash_signatures
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize("common, own", [(1, 0), (2, 1), (40, 10), (900, 100)])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(common, own):
    rng = np.random.default_rng(1)
    num_bins = 128
    jaccard = common / (common + 2 * own)
    elements = rng.integers(0, 2**64, (300, common + 2 * own), np.uint64)
    offsets = np.arange(301) * (common + own)
    a, b = (
        minhash_signatures(
            elements[:, start : start + common + own].ravel(), offsets, num_bins
        )
        for start in (0, own)
    )
    estimates = (a == b).mean(axis=1)
    assert (a != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.var() <= 1.2 * jaccard * (1 - jaccard) / num_bins


def test_groups_match_brute_force(spark, no_broadcast):
    around_threshold = [
        replace_random_words(generate_text(20 + n % 3, 100), n, 1 + n % 5)
        for n in range(120)
    ]
    chain = [
        " ".join(generate_text(30, 300).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    boundary_cases = [
        " ".join(generate_text(seed, 22).split()[:num_words])
        for seed, num_words in [(31, 22), (31, 19), (32, 22), (32, 18)]
    ]
    documents = EDGE_CASE_ROWS + [
        (1000 - n, text)
        for n, text in enumerate(around_threshold + chain + boundary_cases)
    ]
    groups_df = group_near_duplicates(
        make_corpus_df(spark, documents), SimilarityConfig(3, 0.85)
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(documents, 3, 85))


def test_finds_non_leader_matches_in_large_buckets_without_comparing_all_pairs(
    spark, monkeypatch
):
    shared_prefix_texts = [
        f"{generate_text(40, 100)} {generate_text(100 + n, 14)}" for n in range(200)
    ]
    extended_texts = [f"{text} more" for text in shared_prefix_texts[:20]]
    edited_copies = [
        replace_random_words(generate_text(41, 150), n, 1) for n in range(200)
    ]
    documents = list(enumerate(shared_prefix_texts + extended_texts + edited_copies))
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    groups_df = group_near_duplicates(
        make_corpus_df(spark, documents),
        SimilarityConfig(3, 0.85, bands=4, band_bins=1),
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(documents, 3, 85))
    assert pair_counts[1] > 0 and sum(pair_counts) < 5 * len(documents)


def generate_templated_pages(count: int) -> list[str]:
    """Generate synthetic 100-word pages in which every eighth word takes one of eight random values."""
    rng = random.Random(3)
    words = list(enumerate(generate_text(42, 100).split()))
    return [
        " ".join(f"v{rng.randrange(8)}" if i % 8 == 7 else word for i, word in words)
        for _ in range(count)
    ]


def test_distinguishes_templated_pages_without_comparing_all_pairs(spark, monkeypatch):
    pages = generate_templated_pages(1_500)
    pair_counts = []
    original_filter = crowds._with_near_bitmaps

    def filter_spy(pairs, *args):
        pair_counts.extend([pairs.count(), original_filter(pairs, *args).count()])
        return original_filter(pairs, *args)

    monkeypatch.setattr(crowds, "_with_near_bitmaps", filter_spy)
    documents = list(
        enumerate(pages + [page.replace("v1", "v2", 2) for page in pages[:100]])
    )
    groups_df = group_near_duplicates(
        make_corpus_df(spark, documents), SimilarityConfig(3, 0.85)
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(documents, 3, 85))
    num_candidates, num_verified = pair_counts
    assert (
        num_candidates < 100 * len(documents) and 0 < num_verified < len(documents) / 10
    )


def test_finds_all_matches_just_above_default_threshold(spark):
    originals = [generate_text(1000 + n, 54 + 5 * (n % 40)).split() for n in range(400)]
    truncated = [words[: (len(words) - 4) * 4 // 5 + 4] for words in originals]
    groups_df = group_near_duplicates(
        make_corpus_df(spark, enumerate(map(" ".join, originals + truncated)))
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(n, n % 400) for n in range(800)]
    )


def test_keeps_exactly_one_row_per_group(spark):
    documents_df = make_corpus_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (12, generate_text(7, 99)),
            (12, replace_random_words(generate_text(7, 99), 1, 1)),
            (13, generate_text(7, 99)),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [None, None, -3, 1, 2, 3, 4, 6, 7, 8, 9, 9, 10, 11, 12, 2**62]
    assert [
        doc_id
        for (doc_id,) in collect_rows(deduplicated_df.orderBy("doc_id"), "doc_id")
    ] == expected


def test_empty_input(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).isEmpty()
