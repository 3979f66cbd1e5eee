"""Tests that each pipeline stage takes effect and that clean documents pass through. The credential here is fake."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakewright.llm.__main__ import main
from lakewright.llm.corpus import load
from lakewright.llm.scratch import store
from lakewright.plans.workspace import shared_folder
from tests.llm.brute_force import byte_tokenizer
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)
from tests.support import to_arrow_table, assert_rows, collect_rows

DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, n_chars bigint",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)
BENCHMARK_TEXT = generate_text(50, 25)


def write_data_dir(data_dir, documents: list[tuple]) -> str:
    tables = {
        "documents": to_arrow_table(
            DOCUMENTS_SCHEMA,
            [(doc_id, text, len(text or "")) for doc_id, text in documents],
        ),
        "labels": to_arrow_table(
            "doc_id bigint, quality int", [(n, 1) for n in range(100, 200)]
        ),
        "benchmark": to_arrow_table(
            "item_id bigint, text string", [(1, BENCHMARK_TEXT)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 150) for n in range(100, 300)}
    clean_docs[
        299
    ] += f"\n| a | b |\n|{'-' * 32}|{'-' * 24}|\nhttps://example.org/2024/01/15/1234567/index.html"
    dropped_by_stage = {
        "quality_rules": {
            1: None,
            2: "too short",
            **{n: generate_text(n, 150).replace(" ", "$ ") for n in range(3, 40)},
        },
        "near_dedup": {
            400: clean_docs[100],
            401: replace_random_words(clean_docs[101], 1, 1),
        },
        "decontamination": {402: f"{generate_text(402, 80)} {BENCHMARK_TEXT}"},
    }
    expected_docs = clean_docs | {403: f"{generate_text(403, 80)} token=0123456789"}
    remaining_docs = expected_docs | {
        doc_id: text
        for dropped in dropped_by_stage.values()
        for doc_id, text in dropped.items()
    }
    data_dir = write_data_dir(tmp_path, list(remaining_docs.items()))

    documents_df = load(spark, data_dir, "documents")
    *filter_stages, (_, encode_stage) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        input_df = documents_df
        documents_df = store(stage(spark, documents_df, data_dir), name)
        remaining_docs = {
            doc_id: text
            for doc_id, text in remaining_docs.items()
            if doc_id not in dropped_by_stage.get(name, {})
        }
        assert documents_df.dtypes == input_df.dtypes
        assert_rows(
            documents_df.select("doc_id"), [(doc_id,) for doc_id in remaining_docs]
        )

    expected_docs[403] = expected_docs[403].replace("0123456789", corpus_pipeline.MASK)
    assert_rows(
        documents_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected_docs.items()],
    )
    encoded_rows = collect_rows(
        encode_stage(spark, documents_df, data_dir), "doc_id", "ids"
    )
    assert dict(encoded_rows) == {
        doc_id: byte_tokenizer().encode_ordinary(text)
        for doc_id, text in expected_docs.items()
    }


@pytest.mark.parametrize(
    "documents, kept",
    [(EDGE_CASE_ROWS, [None, 7, 8, 9, 9, 2**62]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, documents, kept
):
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, documents))
    assert_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert {
        path.name.rpartition("-")[0]
        for path in set(shared_dir.glob("*")) - existing_paths
    } == {"byte_bpe", "generation"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES[1:])
def test_standalone_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, stage
):
    documents_df = make_corpus_df(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", F.lit("many")
    )
    result_df = stage(spark, documents_df, write_data_dir(tmp_path, []))
    if name == "byte_bpe":
        expected = [
            (doc_id, byte_tokenizer().encode_ordinary(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        ]
        assert_rows(result_df.select("doc_id", "ids"), expected)
    else:
        remaining_rows = (
            set(EDGE_CASE_ROWS) - {(5, "ONE"), (None, generate_text(2, 60))}
            if name == "near_dedup"
            else EDGE_CASE_ROWS
        )
        assert result_df.dtypes == documents_df.dtypes
        assert_rows(
            result_df.select("doc_id", "text", "n_chars"),
            [(*row, "many") for row in remaining_rows],
        )


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "byte_bpe_round_trip",
            write_data_dir(tmp_path, EDGE_CASE_ROWS),
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(EDGE_CASE_ROWS)
