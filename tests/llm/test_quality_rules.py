"""Tests that quality counts match a reference implementation and that the likelihood ratio rejects text unlike the trusted set."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lakewright.llm import corpus as tables
from lakewright.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    fit_log_ratios,
)
from tests.llm.brute_force import compute_quality_counts
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_rows, make_df, get_physical_plan, collect_rows


def test_counts_match_reference_and_determine_result_without_target_documents(spark):
    rng = random.Random(1)
    documents = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(["a ", "b ", "a\n", "é|\t"], k=n)))
        for n in range(90)
    ]
    documents_df = make_corpus_df(spark, documents)
    expected = [
        (
            doc_id,
            *compute_quality_counts(text),
            not compute_quality_counts(text)[-1],
            0.0,
        )
        for doc_id, text in documents
    ]
    assert_rows(
        assess_quality(documents_df, fit_log_ratios(documents_df, F.lit(False))),
        expected,
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    documents_df = make_corpus_df(spark, [(1, "a b"), (2, "a c")])
    log_ratios = fit_log_ratios(documents_df, F.col("doc_id") == 1, min_deviations=0)
    scores = dict(
        collect_rows(assess_quality(documents_df, log_ratios), "doc_id", "score")
    )
    assert scores == pytest.approx(
        {1: 2 * math.log(1.5) / 3, 2: 2 * math.log(0.5) / 3}, abs=1e-4
    )


def test_drops_corrupted_text_and_keeps_unlabelled_prose_without_python_udf_or_shuffle(
    spark,
):
    # The last 30 documents are deliberately corrupted for this test.
    documents_df = make_corpus_df(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 150)
                    if n < 270
                    else generate_text(n, 150).replace(" ", "$ ")
                ),
            )
            for n in range(300)
        ],
    )
    filtered_df = drop_low_quality(
        documents_df, fit_log_ratios(documents_df, F.col("doc_id") < 100)
    )
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(270)])
    assert not any(
        node in get_physical_plan(filtered_df)
        for node in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize("broadcast_ids", [0, 9])
def test_add_trusted_flag_does_not_add_or_drop_rows(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_ids)
    labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [(8, 1), (8, 1), (8, 0), (9, None), (None, 1), (99, 1)],
    )
    flagged_df = tables.add_trusted_flag(
        make_corpus_df(spark, EDGE_CASE_ROWS), labels_df
    )
    assert_rows(
        flagged_df, [(doc_id, text, doc_id == 8) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_empty_input(spark):
    assert assess_quality(
        make_corpus_df(spark, []),
        fit_log_ratios(make_corpus_df(spark, EDGE_CASE_ROWS), F.lit(True), raw=False),
    ).isEmpty()
