"""Tests for record-level JSON ingestion. All test data, including the corrupt records, is synthetic."""

import gzip
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakewright.evaluation.datasets import read_dataset, validate_dataset
from lakewright.evaluation.generation import TASK_SCHEMA
from lakewright.evaluation.grading import grade_dataset
from lakewright.evaluation.imports import import_test_sets
from lakewright.functions.variants import matches_type
from lakewright.sources.landing import scan_landing_files
from lakewright.sources.records import read_json_records, parse_record_fields
from tests.scripted_model import scripted_model
from tests.support import (
    assert_rows,
    make_df,
    read_json,
    collect_rows,
    settings,
    write_tree,
)


def random_json_value(rng: random.Random, depth: int = 3):
    text = "".join(
        rng.choices(
            ['"', "\\", "\\\\", "[", "]", "{", "}", ",", "é😀", "\n", " "],
            k=rng.randrange(9),
        )
    )
    children = [
        random_json_value(rng, depth - 1)
        for _ in range(rng.randrange(4) if depth else 0)
    ]
    return rng.choice(
        [
            text,
            text,
            5,
            None,
            children,
            {f"{text}{n}": value for n, value in enumerate(children)},
        ]
    )


@pytest.mark.parametrize("split_bytes", [7, 200, 10**8])
def test_array_elements_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    arrays = {
        f"{n}.json": [random_json_value(rng) for _ in range(n)]
        for n in (0, 1, 2, 30, 31)
    }
    files = {
        name: json.dumps(values, indent=len(values) % 2 or None, ensure_ascii=False)
        for name, values in arrays.items()
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records_df = read_json_records(spark, write_tree(tmp_path, files), arrays=True)
        elements = collect_rows(
            records_df.selectExpr(
                "source_file", "position", "json", "spark_partition_id()"
            )
        )
    expected = [
        (name, position, value)
        for name, values in arrays.items()
        for position, value in enumerate(values)
    ]
    assert [
        (name, position, json.loads(text))
        for name, position, text, _ in sorted(elements)
    ] == expected
    assert (
        len({partition_id for name, *_, partition_id in elements if name == "30.json"})
        > 1
    ) == (split_bytes < 10**8)


def test_corrupt_records_are_isolated_without_data_loss(spark, tmp_path):
    files = {
        "_edited.json": '﻿[{"n": 1}, {"n": 2,}, {"n": "3"}, 4, {"n": 5, "n": 5}, {"n": 6, "more": []}, ]\n',
        ".cut.json": '[{"n": 7}, {"n": 8}',
        "sub/object.json": '{\n"n": 9, "m": 0\n}',
        "empty.json": "",
        "joined.json": '[{"n": 11} {"n": 12}, {"n": 13}][{"n": 14}]',
    }
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b'[{"n": 10}]'))
    parsed_df = parse_record_fields(
        read_json_records(spark, write_tree(tmp_path, files), arrays=True), "n int"
    )
    assert_rows(
        parsed_df.filter("read_error IS NULL").select("n"),
        [(1,), (6,), (7,), (8,), (9,), (10,)],
    )
    assert_rows(
        parsed_df.dropna(subset="read_error").selectExpr(
            "source_file", "position", "json", "left(read_error, 24)"
        ),
        [
            ("_edited.json", 1, '{"n": 2,}', "The record is not valid "),
            ("_edited.json", 2, '{"n": "3"}', "'n' is not of the type i"),
            ("_edited.json", 3, "4", "The record is not a JSON"),
            ("_edited.json", 4, '{"n": 5, "n": 5}', "The record is not valid "),
            ("joined.json", 0, '{"n": 11} {"n": 12}', "The record is not valid "),
            ("joined.json", 1, '{"n": 13}][{"n": 14}', "The record is not valid "),
            (".cut.json", 2, "", "A record is missing here"),
        ],
    )


def test_matches_type_validates_nested_values(spark):
    cases = {
        '{"a": ["x"], "b": {"k": 1.5}, "c": true, "other": 1}': (True, True),
        '{"a": ["x", null]}': (True, False),
        '{"a": [1]}': (False, False),
        '{"a": "[]"}': (False, False),
        '{"b": {"k": "1"}}': (False, False),
        '{"c": "true"}': (False, False),
        "[]": (False, False),
    }
    value = F.parse_json("text")
    schema = "a array<string>, b map<string, double>, c boolean"
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert collect_rows(
        df.select(matches_type(value, schema), matches_type(value, schema, nulls=False))
    ) == list(cases.values())


def test_strict_scan_includes_hidden_files_and_fails_on_bad_input(spark, tmp_path):
    landing_dir = write_tree(
        tmp_path,
        {
            "one.json": '{"n": 1}',
            "_two.json": '{"n": 2}',
            "sub/.three.json": '{"n": 3}',
        },
    )
    assert_rows(
        scan_landing_files(spark, landing_dir, "n int", "json"), [(1,), (2,), (3,)]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_landing_files(
            spark, write_tree(tmp_path, {"_cut.json": '{"n": '}), "n int", "json"
        ).collect()
    with pytest.raises(FileNotFoundError):
        read_json_records(spark, f"{tmp_path}/typo", arrays=True)


def test_landing_scan_preserves_partition_columns(spark, tmp_path):
    spark.range(2).selectExpr("id", "id + 5 AS day").write.parquet(
        f"{tmp_path}/in", partitionBy="day"
    )
    pq.write_table(pa.table({"id": [2]}), tmp_path / "in/day=6/_late.parquet")
    assert_rows(
        scan_landing_files(spark, f"{tmp_path}/in", "id bigint, day bigint", "parquet"),
        [(0, 5), (1, 6), (2, 6)],
    )


@pytest.mark.parametrize("arrays", [True, False])
def test_type_mismatch_rejects_or_fails_only_the_invalid_case(spark, tmp_path, arrays):
    case = {
        "task_id": 1,
        "prompt_template": "{word}",
        "prompt_inputs": {"word": "fine"},
        "solution_criteria": ["ok"],
    }
    list_inputs_case = case | {
        "case_id": 1,
        "prompt_inputs": [{"input_name": "word", "input_value": "fine"}],
    }
    files = {
        "one.json": [list_inputs_case],
        "_two.json": [case, case | {"case_id": 3, "solution_criteria": "tbd"}],
    }
    serialize = (
        json.dumps if arrays else lambda cases: "\n".join(map(json.dumps, cases))
    )
    dataset_dir = write_tree(
        tmp_path / "in", {name: serialize(cases) for name, cases in files.items()}
    )

    tasks_df = make_df(spark, TASK_SCHEMA, [(1, None, ["word"])])
    validate_dataset(read_dataset(spark, dataset_dir, arrays), tasks_df, str(tmp_path))
    [rejected], valid = read_json(tmp_path / "rejected"), read_json(
        tmp_path / "dataset"
    )
    assert [case["prompt_inputs"] for case in valid] == [
        list_inputs_case["prompt_inputs"]
    ] * 2
    assert (
        rejected["reasons"][0] == "'solution_criteria' is not of the type array<string>"
    )
    assert (
        rejected["origin"]["source_file"] == "_two.json"
        and "tbd" in rejected["origin"]["json"]
    )

    graded_df = grade_dataset(
        spark,
        dataset_dir,
        scripted_model,
        scripted_model,
        f"{tmp_path}/graded",
        2,
        arrays=arrays,
    )
    assert_rows(
        graded_df.selectExpr("case_id = 3", "score", "failed"),
        [*[(False, 8.0, False)] * 2, (True, None, True)],
    )


def test_import_writes_dataset_and_preserves_raw_rejected_cases(spark, tmp_path):
    valid_case = {
        "scenario": "s",
        "prompt_inputs": {"b": "2", "B": "1"},
        "solution_criteria": [],
    }
    invalid_cases = [
        valid_case | {"prompt_inputs": {"b": None}},
        valid_case | {"solution_criteria": None},
        "case",
    ]
    files = {
        "_7.json": json.dumps([*invalid_cases, valid_case], indent=2),
        "sub/greetings.json": f"[{json.dumps(valid_case)}, {{oops}}]",
    }
    cases_df = import_test_sets(
        spark, write_tree(tmp_path / "in", files), str(tmp_path)
    )
    statuses = ["bad_inputs", "bad_criteria", "bad_inputs", "accepted"]
    assert_rows(
        cases_df.filter("task_id = 7").select("position", "status"), enumerate(statuses)
    )

    dataset_df = read_dataset(spark, f"{tmp_path}/dataset")
    assert (
        collect_rows(dataset_df, "prompt_inputs", "read_error")
        == [([("B", "1"), ("b", "2")], None)] * 2
    )
    assert dataset_df.select("case_id").dropna().distinct().count() == 2
    rejected = {
        (case["source_file"], case["position"]): case
        for case in read_json(tmp_path / "rejected")
    }
    assert [
        json.loads(rejected["_7.json", position]["json"]) for position in range(3)
    ] == invalid_cases
    assert rejected["sub/greetings.json", 1]["json"] == "{oops}" and all(
        case["reason"] for case in rejected.values()
    )
