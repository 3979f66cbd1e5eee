"""Predefined queries on the ``eval_cases`` table in a data directory. None of them calls a model."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.evaluation.prompts import render_case_prompt
from lakewright.evaluation.scores import summarize_scores, parse_grade, add_score_bands


def eval_prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each case's prompt template with its inputs.

    Unknown placeholders are left as is, so missing inputs can be spotted before paying for model calls.
    """
    return load(spark, data_dir, "eval_cases").select(
        "case_id", render_case_prompt().alias("prompt")
    )


def eval_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and band of each stored grader reply.

    Both are null if the reply is not a JSON object with a numeric score.
    """
    return add_score_bands(_load_scores(spark, data_dir)).drop("task_id")


def eval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts, mean score and pass rate for the stored grader replies, per task and overall.

    The overall row has a null ``task_id``. Replies without a score are counted as errors and excluded from the
    mean score and pass rate.
    """
    return summarize_scores(_load_scores(spark, data_dir))


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = load(spark, data_dir, "eval_cases")
    return cases.select(
        "case_id", "task_id", parse_grade(cases.grader_reply)["score"].alias("score")
    )
