"""Run a candidate model on test cases and score its outputs with a grader model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.evaluation.datasets import read_dataset, read_error
from lakewright.evaluation.generation import call_model_and_parse, generate_dataset
from lakewright.evaluation.prompts import render_case_prompt, build_request
from lakewright.evaluation.scores import summarize_scores, parse_grade
from lakewright.functions.logic import let
from lakewright.operators.inference import Model, call_model
from lakewright.plans.workspace import materialize
from lakewright.sources.files import store_json, write_json

RESULT_COLUMNS = (
    "output_text",
    "score",
    "reasoning",
    "grader_reply",
    "error",
    "failed",
)


def grade_cases(
    cases: DataFrame,
    candidate: Model,
    grader: Model,
    max_concurrent_calls: int,
    mandatory_criteria: Sequence[str] = (),
    progress: str | None = None,
) -> DataFrame:
    """Add the candidate's ``output_text`` and the grader's ``score`` and ``reasoning`` to each case.

    If either call fails, the case is marked ``failed`` with an ``error`` and the run continues. Cases with a read error
    are marked the same way without calling a model. Result columns from a previous run are overwritten.
    """
    input_df = (
        cases.drop(*RESULT_COLUMNS)
        .withColumn("error", read_error(cases))
        .drop("read_error")
    )
    cases = input_df.filter(F.isnull("error")).drop("error")
    malformed_df = input_df.filter(F.isnotnull("error"))
    candidate_request = build_request(
        "candidate", "case_id", render_case_prompt(), prompt_inputs=cases.prompt_inputs
    )
    outputs = call_model(
        cases.withColumn("request", candidate_request),
        candidate,
        max_concurrent_calls,
        progress=progress,
    )
    outputs = outputs.withColumnRenamed("reply", "output_text").unionByName(
        malformed_df, allowMissingColumns=True
    )

    grader_fields = {
        name: F.col(name)
        for name in (
            "task_description",
            "prompt_inputs",
            "output_text",
            "solution_criteria",
        )
    }
    mandatory = F.lit(list(mandatory_criteria)).cast("array<string>")
    gradable = outputs.filter(F.isnull("error")).drop("error")
    grader_requests = gradable.withColumn(
        "request",
        build_request(
            "grade", "case_id", **grader_fields, mandatory_criteria=mandatory
        ),
    )
    graded = call_model_and_parse(
        "grade",
        _parse_scored_grade,
        grader_requests,
        grader,
        max_concurrent_calls,
        progress,
    ).select(
        *gradable.columns,
        "grade.score",
        "grade.reasoning",
        F.col("reply").alias("grader_reply"),
        "error",
    )
    results = graded.unionByName(
        outputs.filter(F.isnotnull("error")), allowMissingColumns=True
    )
    return results.withColumn("failed", F.isnotnull("error"))


def _parse_scored_grade(reply: Column) -> Column:
    return let(
        parse_grade(reply), lambda grade: F.when(grade["score"].isNotNull(), grade)
    )


def grade_dataset(
    spark: SparkSession,
    dataset_path: str,
    candidate: Model,
    grader: Model,
    target: str,
    max_concurrent_calls: int,
    mandatory_criteria: Sequence[str] = (),
    arrays: bool = False,
    progress: str | None = None,
) -> DataFrame:
    """Grade cases from :func:`read_dataset`, write the results as JSON to the new directory ``target``, and return them."""
    cases = materialize(read_dataset(spark, dataset_path, arrays))
    results = grade_cases(
        cases, candidate, grader, max_concurrent_calls, mandatory_criteria, progress
    )
    write_json(results, target)
    return results


def evaluate_prompts(
    tasks: DataFrame,
    model: Model,
    target: str,
    max_concurrent_calls: int,
    ideas_per_task: int = 3,
    mandatory_criteria: Sequence[str] = (),
    progress: str | None = None,
) -> DataFrame:
    """Evaluate each task's prompt template end to end, using one model for every step, and return the report.

    Writes ``dataset``, ``results`` and ``report`` to the new directory ``target``. Cases that could not be
    generated count as errors for their task. Rerunning with the same ``progress`` directory makes only the calls
    that failed or were never attempted.
    """
    dataset_path = f"{target}/dataset"
    cases = generate_dataset(
        tasks, model, dataset_path, max_concurrent_calls, ideas_per_task, progress
    )
    grading_args = (
        model,
        model,
        f"{target}/results",
        max_concurrent_calls,
        mandatory_criteria,
    )
    results = grade_dataset(
        tasks.sparkSession, dataset_path, *grading_args, progress=progress
    )
    scores = results.select("task_id", "score").union(
        cases.filter("failed").select("task_id", F.lit(None))
    )
    return store_json(summarize_scores(scores), f"{target}/report")
