"""Tests for model calls and prompt evaluation. All models, prompts and replies are synthetic."""

import json
import os
import time
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from lakewright.evaluation.datasets import validate_dataset
from lakewright.evaluation.generation import TASK_SCHEMA, generate_ideas, extract_tasks
from lakewright.evaluation.grading import evaluate_prompts, grade_cases
from lakewright.evaluation.prompts import render_case_prompt
from lakewright.evaluation.regression import compare_prompts
from lakewright.evaluation.scores import summarize_scores, add_score_bands
from lakewright.operators.inference import Endpoint, Retries, call_model
from tests.scripted_model import FAILURE_TRIGGERS, scripted_model
from tests.support import assert_rows, make_df, read_json, collect_rows


def make_requests_df(spark, count: int):
    return spark.range(count).selectExpr("id", "struct(id) AS request")


def test_restarted_run_calls_model_only_for_new_requests(spark, tmp_path):
    def model(request: dict) -> str:
        (tmp_path / f"call-{uuid4().hex}").touch()
        return str(request["id"])

    for count, expected_total_calls in (12, 12), (12, 12), (3, 12), (15, 15):
        replies_df = call_model(
            make_requests_df(spark, count), model, 1, 5, progress=f"{tmp_path}/progress"
        )
        assert_rows(replies_df, [(n, str(n), None) for n in range(count)])
        assert len(list(tmp_path.glob("call-*"))) == expected_total_calls


def test_resumed_run_retries_only_failures_and_cache_is_scoped_by_label(
    spark, tmp_path
):
    def model(request: dict) -> str:
        (tmp_path / f"call-{uuid4().hex}").touch()
        if (tmp_path / "outage").exists() and request["id"] < 4:
            return {0: "garbled"}[request["id"]]
        return "fine"

    def run(label: str) -> tuple[int, int]:
        calls_before = len(list(tmp_path.glob("call-*")))
        options = {"is_usable": lambda reply: reply == "fine"}
        replies_df = call_model(
            make_requests_df(spark, 10),
            Endpoint(model, label),
            2,
            progress=checkpoint_dir,
            **options,
        )
        return (
            len(list(tmp_path.glob("call-*"))) - calls_before,
            replies_df.filter("reply = 'fine' AND error IS NULL").count(),
        )

    checkpoint_dir = f"{tmp_path}/progress"
    (tmp_path / "outage").touch()
    assert run("first") == (10, 6)
    (tmp_path / "outage").unlink()
    assert [run("first"), run("first"), run("second")] == [(4, 10), (0, 10), (10, 10)]


def test_unlabeled_models_do_not_share_cached_replies(spark, tmp_path):
    for reply in "old", "new":
        replies_df = call_model(
            make_requests_df(spark, 1), lambda _: reply, 1, progress=str(tmp_path)
        )
        assert collect_rows(replies_df, "reply") == [(reply,)]


def test_transient_errors_are_retried_until_circuit_breaker_opens(spark, tmp_path):
    def model(request: dict) -> str:
        (tmp_path / f"{request['id']}-{uuid4().hex}").touch()
        if request["id"] or len(list(tmp_path.glob("0-*"))) < 3:
            raise TimeoutError("busy")
        return "at last"

    endpoint = Endpoint(
        model, retries=Retries(attempts=4, first_delay=0.01, patience=2)
    )
    replies_df = call_model(make_requests_df(spark, 5).coalesce(1), endpoint, 1)
    assert_rows(
        replies_df,
        [(0, "at last", None), *((n, None, "TimeoutError: busy") for n in range(1, 5))],
    )
    assert [len(list(tmp_path.glob(f"{n}-*"))) for n in range(5)] == [3, 4, 4, 1, 1]


def test_exponential_backoff_is_capped_at_max_delay():
    delays = Retries(attempts=5, first_delay=1, max_delay=5).pauses()
    assert all(
        limit / 2 <= delay <= limit
        for delay, limit in zip(delays, [1, 2, 4, 5], strict=True)
    )


def test_resumed_evaluation_retries_failed_calls_at_every_step(spark, tmp_path):
    def model(request: dict) -> str:
        (tmp_path / f"{request['step']}-{uuid4().hex}").touch()
        return scripted_model(request)

    descriptions = {1: "fine unwritable unanswerable ungradable", 2: "unimaginable"}
    tasks = make_df(
        spark,
        TASK_SCHEMA,
        [
            (task_id, text, ["word"], "Repeat {word}")
            for task_id, text in descriptions.items()
        ],
    )
    for run_index, expected_total_calls in enumerate([[2, 4, 3, 2], [3, 5, 4, 3]]):
        endpoint = Endpoint(model, "scripted", Retries(attempts=1))
        evaluate_prompts(
            tasks,
            endpoint,
            f"{tmp_path}/{run_index}",
            2,
            ideas_per_task=4,
            progress=f"{tmp_path}/progress",
        )
        assert [
            len(list(tmp_path.glob(f"{step}-*"))) for step in FAILURE_TRIGGERS
        ] == expected_total_calls


def test_unpaired_surrogate_fails_only_affected_row(spark):
    def model(request: dict) -> str:
        if request["id"] == 0:
            raise ValueError("cut \ud83d")
        return "cut \ud83d" if request["id"] == 1 else "whole 😀"

    first, second, third = collect_rows(
        call_model(make_requests_df(spark, 3), model, 1).orderBy("id"), "reply", "error"
    )
    assert first == (None, "ValueError: cut \\ud83d") and third == ("whole 😀", None)
    assert second[0] is None and second[1].startswith("UnicodeEncodeError")


def test_each_request_is_sent_once_across_batches(spark, tmp_path):
    def model(request: dict):
        (tmp_path / f"{request['id']}-{uuid4().hex}").touch()
        return {1: None}.get(request["id"], str(60 // request["id"]))

    replies_df = call_model(
        make_requests_df(spark, 25), model, max_concurrent_calls=2, calls_per_task=5
    )
    errors = dict(collect_rows(replies_df.dropna(subset="error"), "id", "error"))
    assert (
        errors.keys() == {0, 1}
        and errors[0].startswith("ZeroDivisionError")
        and "not text" in errors[1]
    )
    assert_rows(
        replies_df.dropna(subset="reply").drop("error"),
        [(n, str(60 // n)) for n in range(2, 25)],
    )
    assert len(list(tmp_path.iterdir())) == 25


@pytest.mark.parametrize("limit", [1, 9])
def test_concurrent_calls_stay_within_limit(spark, limit):
    def model(_: dict) -> str:
        start = time.time()
        time.sleep(0.02)
        return json.dumps([start, time.time()])

    intervals = [
        json.loads(row.reply)
        for row in call_model(make_requests_df(spark, 40), model, limit).collect()
    ]
    peak_concurrency = max(
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    )
    assert min(limit, 2) <= peak_concurrency <= limit


def test_worker_crash_does_not_drop_or_duplicate_replies(spark, tmp_path):
    def model(request: dict) -> str:
        if request["id"] == 7 and not (tmp_path / "crashed").exists():
            (tmp_path / "crashed").touch()
            os._exit(1)
        return "fine"

    assert_rows(
        call_model(make_requests_df(spark, 20), model, 2),
        [(n, "fine", None) for n in range(20)],
    )
    assert (tmp_path / "crashed").exists()


def test_prompt_is_rendered_with_last_non_null_input_value(spark):
    inputs = [("x", "1"), ("x", "5"), ("x", None), (None, "6"), None]
    cases = [
        {"prompt_template": "{x} {y} {{x}}", "prompt_inputs": prompt_inputs}
        for prompt_inputs in (inputs, None)
    ]
    assert collect_rows(
        make_df(spark, "eval_cases", cases).select(render_case_prompt())
    ) == [("5 {y} {5}",), ("{x} {y} {x}",)]


def test_extract_tasks_uses_lowest_case_id_per_task(spark):
    cases = make_df(
        spark, "eval_cases", [(9, 1, "later", ["b"]), (2, 1, "first", ["a"])]
    )
    assert collect_rows(extract_tasks(cases)) == [(1, "first", ["a"], None)]


def test_score_bands_and_summaries(spark):
    results = make_df(
        spark,
        "task_id bigint, score double",
        [(1, 5), (1, 6), (1, 7), (2, 8), (3, None)],
    )
    expected_bands = [
        ("low", False),
        ("medium", False),
        ("medium", True),
        ("high", True),
        (None, None),
    ]
    assert collect_rows(add_score_bands(results), "band", "passed") == expected_bands
    expected_per_task = [
        (1, 3, 0, 6.0, 100 / 3),
        (2, 1, 0, 8.0, 100.0),
        (3, 0, 1, 0.0, 0.0),
    ]
    assert_rows(
        summarize_scores(results), [*expected_per_task, (None, 4, 1, 6.5, 50.0)]
    )
    assert collect_rows(summarize_scores(results.limit(0))) == [(None, 0, 0, 0.0, 0.0)]


def test_grader_prompt_includes_task_inputs_output_and_criteria(spark):
    case = (
        1,
        1,
        "the task",
        [],
        "Say {x}",
        None,
        [("x", "the input")],
        ["the criterion"],
    )
    result = grade_cases(
        make_df(spark, "eval_cases", [case]),
        candidate=lambda request: request["prompt"].upper(),
        grader=lambda request: json.dumps({"score": 9, "reasoning": request["prompt"]}),
        max_concurrent_calls=1,
        mandatory_criteria=["the must"],
    ).first()
    assert (result.output_text, result.score, result.failed) == (
        "SAY THE INPUT",
        9.0,
        False,
    )
    assert all(
        text in result.reasoning
        for text in ("the task", "the input", "SAY THE", "the criterion", "the must")
    )


def test_evaluation_continues_after_failures_at_every_step(spark, tmp_path):
    descriptions = {1: "fine unwritable unanswerable ungradable", 2: "unimaginable"}
    tasks = make_df(
        spark,
        TASK_SCHEMA,
        [
            (task_id, text, ["word"], "Repeat {word}")
            for task_id, text in descriptions.items()
        ],
    )
    report = evaluate_prompts(
        tasks, scripted_model, str(tmp_path), max_concurrent_calls=2, ideas_per_task=4
    )
    assert_rows(
        report, [(1, 1, 3, 8.0, 100.0), (2, 0, 1, 0.0, 0.0), (None, 1, 4, 8.0, 100.0)]
    )
    assert (
        len(read_json(tmp_path / "dataset")) == len(read_json(tmp_path / "report")) == 3
    )
    outputs = {
        result["scenario"]: result["output_text"]
        for result in read_json(tmp_path / "results")
    }
    assert outputs == {
        "fine": "Repeat fine",
        "unanswerable": None,
        "ungradable": "Repeat ungradable",
    }


def test_idea_generation_prompt_includes_input_descriptions(spark):
    tasks = make_df(
        spark,
        TASK_SCHEMA,
        [(1, "Greet", ["name"], "Hi {name}", {"name": "whom to greet"})],
    )
    ideas = generate_ideas(tasks, lambda request: json.dumps([request["prompt"]]), 1, 1)
    assert '"input_descriptions":{"name":"whom to greet"}' in ideas.first().scenario


def test_cases_are_validated_against_task_inputs(spark, tmp_path):
    tasks = make_df(
        spark, TASK_SCHEMA, [(1, None, ["b", None, "a", "b"], None, {"a": "a word"})]
    )
    cases = {
        1: ([("a", ""), ("b", "x"), ("b", "y"), (None, "z"), None], ["fine", None]),
        2: ([("a", None), ("B", "x")], ["fine"] * 5),
        3: (None, None),
    }
    rows = [
        {
            "case_id": n,
            "task_id": 1,
            "prompt_inputs": inputs,
            "solution_criteria": criteria,
        }
        for n, (inputs, criteria) in cases.items()
    ]
    validated_df = validate_dataset(
        make_df(spark, "eval_cases", rows), tasks, str(tmp_path)
    )
    expected = [
        (1, [], [], 1, True),
        (2, ["a", "b"], ["B"], 5, False),
        (3, ["a", "b"], [], 0, False),
    ]
    assert_rows(
        validated_df.select(
            "case_id", "missing_inputs", "unknown_inputs", "criteria_count", "valid"
        ),
        expected,
    )
    assert [case["case_id"] for case in read_json(tmp_path / "dataset")] == [1]
    assert [case["reasons"][0] for case in read_json(tmp_path / "rejected")] == [
        "Lacks the input 'a': a word"
    ] * 2


def test_prompt_comparison_uses_only_cases_scored_for_both_prompts(spark, tmp_path):
    def grader(request: dict) -> str:
        assert request["mandatory_criteria"] == ["No rhymes"]
        return json.dumps(
            {"score": int(request["output_text"]), "reasoning": "It says so."}
        )

    prompts = [
        (1, "7", "6"),
        (1, "2", "9"),
        (1, "3", "6"),
        (1, "9", "no number"),
        (2, None, "9"),
    ]
    rows = [
        dict(zip(("task_id", "prompt_template", "scenario"), case), case_id=1)
        for case in prompts
    ]
    cases = make_df(spark, "eval_cases", rows)
    templates = map(F.col, ("prompt_template", "scenario"))
    report = compare_prompts(
        cases, *templates, scripted_model, grader, f"{tmp_path}/out", 2, ["No rhymes"]
    )
    assert_rows(report, [(1, 3, 1, 4.0, 7.0, 1, 1), (2, 0, 1, 0.0, 0.0, 0, 0)])
    assert sorted(
        case["revised"]["output_text"] for case in read_json(tmp_path / "out")
    ) == [*"6699", "no number"]
