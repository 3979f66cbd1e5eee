"""Tests that the fill-in-the-middle transform matches the brute-force reference and is reversible."""

import pytest
from pyspark.sql import functions as F

from lakewright.llm.infilling import (
    InfillingConfig,
    compute_cut_offsets,
    fill_in_middle,
    restore_text,
)
from tests.llm.brute_force import apply_fill_in_middle
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_rows, get_physical_plan, collect_rows

EDGE_CASE_TEXTS = [
    "a <S> b",
    "<M>",
    "<<P",
    "<",
    "P><S",
    "x<\n>y",
    "😀é😀ab́",
    "a",
    "<p> <s>",
]


@pytest.mark.parametrize(
    "documents",
    [EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS * 30, 100)), []],
    ids=["odd", "empty"],
)
def test_output_matches_brute_force_and_round_trips(spark, documents):
    fim_df = fill_in_middle(make_corpus_df(spark, documents))
    expected = [
        (doc_id, *apply_fill_in_middle(doc_id, text or ""), text or "")
        for doc_id, text in documents
    ]
    assert_rows(
        fim_df.withColumn("restored", restore_text(F.col("output"), F.col("form"))),
        expected,
    )
    assert "Exchange" not in get_physical_plan(fim_df)


def test_units_rates_and_sentinels_are_configurable(spark):
    line_config = InfillingConfig(
        r"[^\n]*\n", 100, 100, ("<pre>", "<suf>", "<mid>"), seed=2
    )
    documents = [(n, generate_text(n, 20).replace(" ", "\n") + "\n") for n in range(50)]
    fim_df = fill_in_middle(make_corpus_df(spark, documents), line_config)
    assert set(collect_rows(fim_df, "n_units", "form")) == {(20, "spm")}
    assert (
        fim_df.filter(
            F.col("output").rlike(r"\A<suf>(\w+\n)*<pre>(\w+\n)*<mid>(\w+\n)*\z")
        ).count()
        == 50
    )
    assert_rows(
        fim_df.select(
            "doc_id", restore_text(F.col("output"), F.col("form"), line_config)
        ),
        documents,
    )


def test_computes_cut_offsets_for_millions_of_units():
    assert compute_cut_offsets(
        InfillingConfig().units, "ab " * 3_500_000, 7_000_000, 3
    ) == (7_000_000, 5, 10_500_000)


@pytest.mark.parametrize(
    "options",
    [{"unit": "a*"}, {"sentinels": ("|p|", "<s>", "<m>")}, {"sentinels": "aab"}],
)
def test_rejects_irreversible_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)
