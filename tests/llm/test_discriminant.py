"""Tests that the discriminant classifier matches the reference formula and scores every document."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.llm.discriminant import (
    extract_document_features,
    fit_discriminant,
    score_documents,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import make_df, collect_rows


def test_probabilities_match_reference_posteriors(spark):
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + count / 50
        for count in (30, 90)
    ]
    examples = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    invalid_examples = [([9.0] * 3, None), ([9.0] * 3, 7)]
    model = fit_discriminant(
        make_df(
            spark, "features array<double>, label int", examples + invalid_examples
        ),
        3,
        0.3,
        0.2,
    )

    queries = rng.normal(size=(20, 3))
    assert model.probability(queries) == pytest.approx(
        brute_force.compute_posteriors(classes, queries, 0.3, 0.2)
    )


def test_features_match_brute_force(spark):
    expected = [
        (doc_id, pytest.approx(brute_force.document_statistics(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert (
        collect_rows(extract_document_features(make_corpus_df(spark, EDGE_CASE_ROWS)))
        == expected
    )


def test_classifies_held_out_clean_and_corrupted_text(spark):
    # The low-quality examples are synthetic texts that are deliberately corrupted.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
    ]
    texts = [
        (
            generate_text(n, 40 + n)
            if n % 2
            else corruptions[n % 3](generate_text(n, 40 + n))
        )
        for n in range(200)
    ]
    features_df = extract_document_features(make_corpus_df(spark, enumerate(texts)))
    model = fit_discriminant(
        features_df.filter("doc_id % 5 > 0").withColumn("label", F.col("doc_id") % 2)
    )
    assert all(
        round(score) == n % 2
        for n, score in collect_rows(
            score_documents(features_df.filter("doc_id % 5 = 0"), model)
        )
    )

    edge_case_scores = collect_rows(
        score_documents(
            extract_document_features(make_corpus_df(spark, EDGE_CASE_ROWS)), model
        )
    )
    assert [doc_id for doc_id, _ in edge_case_scores] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert (
        all(0 <= score <= 1 for _, score in edge_case_scores)
        and edge_case_scores[0][1] == edge_case_scores[1][1]
    )


@pytest.mark.parametrize("label, expected", [(None, 0.5), (1, 0.95), (0, 0.05)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, label, expected):
    features_df = extract_document_features(make_corpus_df(spark, EDGE_CASE_ROWS))
    model = fit_discriminant(features_df.withColumn("label", F.lit(label).cast("int")))
    assert collect_rows(score_documents(features_df, model), "score") == [
        (pytest.approx(expected),)
    ] * len(EDGE_CASE_ROWS)
    assert score_documents(
        extract_document_features(make_corpus_df(spark, [])), model
    ).isEmpty()
