"""Tests that removed bytes and maximal repeats match a brute-force count of all substrings."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from lakewright.llm import repeats
from lakewright.llm.repeats import BUCKET_BYTES, maximal_repeats, remove_repeats
from lakewright.llm.suffix_arrays import (
    WINDOWS_PER_BATCH,
    SuffixArray,
    find_anchored_segments,
)
from lakewright.plans import workspace
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows

PARAMETRIZE_BUCKET_BYTES = pytest.mark.parametrize(
    "bucket_bytes", [BUCKET_BYTES, 300], ids=["whole", "split"]
)


def generate_repetitive_documents(count: int, max_length: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (n, "".join(rng.choices("aab", k=rng.randint(0, max_length))))
        for n in range(count)
    ]


@PARAMETRIZE_BUCKET_BYTES
def test_removes_only_repeated_bytes(spark, no_broadcast, bucket_bytes):
    passage = generate_text(20, 100)
    texts = [
        *(
            f"{generate_text(30 + n, n)}<{passage[: 190 + 3 * n]}>{generate_text(70 + n, 20)}"
            for n in range(30)
        ),
        *(replace_random_words(generate_text(21, 300), n, 2) for n in range(20)),
        *(
            f"{delimiter}{generate_text(seed, 99)[:size]}{delimiter}"
            for delimiter in "12"
            for seed, size in [(22, 199), (23, 200)]
        ),
        "é" * 101,
        generate_text(6, 30_000)[WINDOWS_PER_BATCH - 150 : WINDOWS_PER_BATCH + 250],
        *(
            generate_text(24, 99)[start:end]
            for start, end in [(0, 150), (150, 300), (0, 300)]
        ),
    ]
    documents = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    cleaned_df = remove_repeats(make_corpus_df(spark, documents), 200, bucket_bytes)
    assert_rows(cleaned_df, brute_force.without_repeats(documents, 200))


@PARAMETRIZE_BUCKET_BYTES
@pytest.mark.parametrize("length", [1, 18])
def test_removes_dense_short_repeats(spark, bucket_bytes, length):
    documents = generate_repetitive_documents(60, 200)
    cleaned_df = remove_repeats(make_corpus_df(spark, documents), length, bucket_bytes)
    assert_rows(cleaned_df, brute_force.without_repeats(documents, length))


@PARAMETRIZE_BUCKET_BYTES
def test_finds_all_occurrences_of_each_maximal_repeat(spark, bucket_bytes):
    passage = generate_text(1, 22)
    documents = [
        *generate_repetitive_documents(25, 50),
        (50, passage),
        (50, passage),
        (None, f"x{passage[:60]}y"),
        (51, "ab" * 30),
    ]
    expected = [
        (xxhash.xxh3_128_hexdigest(repeat), len(repeat), len(occurrences), *occurrence)
        for repeat, occurrences in brute_force.find_maximal_repeats(
            documents, 9
        ).items()
        for occurrence in occurrences
    ]
    assert_rows(
        maximal_repeats(
            make_corpus_df(spark, [*documents, (52, None)]), 9, bucket_bytes
        ),
        expected,
    )


def test_suffixes_with_widely_shared_prefix_are_sorted_in_bounded_slices(
    spark, monkeypatch
):
    def build_bounded_suffix_array(segments, min_length):
        assert len(segments) <= 200
        return SuffixArray(segments, min_length)

    monkeypatch.setattr(repeats, "SuffixArray", build_bounded_suffix_array)
    prefix = generate_text(1, 99)[:220]
    suffixes = [f"{n:03d}" for n in range(1_000)]
    expected = [
        (
            xxhash.xxh3_128_hexdigest(f"{prefix}{suffix[:num_digits]}".encode()),
            220 + num_digits,
            10 ** (3 - num_digits),
            n,
            0,
        )
        for n, suffix in enumerate(suffixes)
        for num_digits in range(3)
    ]
    documents_df = make_corpus_df(
        spark, enumerate(prefix + suffix for suffix in suffixes)
    )
    assert_rows(maximal_repeats(documents_df, 200, bucket_bytes=40_000), expected)


@pytest.mark.parametrize(
    "bucket_bytes", [BUCKET_BYTES, 1_000_000], ids=["whole", "split"]
)
def test_periodic_text_occurrences_are_returned_without_being_materialized(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    repeats_df = maximal_repeats(
        make_corpus_df(spark, [(1, "word " * 1_500)]), 200, bucket_bytes
    )
    totals_df = repeats_df.groupBy("length", "n_occurrences").agg(
        F.count("*"), F.sum("start")
    )
    assert_rows(
        totals_df, [(5 * (1_501 - n), n, n, 5 * sum(range(n))) for n in range(2, 1_462)]
    )
    assert (
        0
        < sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 15_000
    )


def test_segments_cover_each_window_exactly_once():
    text = (generate_text(1, 30_000) + "z" * 999).encode()
    _, starts, _, widths = find_anchored_segments(text, 200)
    assert np.array_equal(np.cumsum(widths), [*starts[1:], len(text) - 199])


def test_empty_input(spark):
    assert remove_repeats(make_corpus_df(spark, [])).isEmpty()
    assert maximal_repeats(make_corpus_df(spark, [])).isEmpty()
