"""Prompt regression testing: compare a current and a revised prompt on the same test set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.evaluation.grading import grade_cases
from lakewright.evaluation.scores import MIN_PASSING_SCORE
from lakewright.functions.logic import make_struct
from lakewright.operators.inference import Model
from lakewright.plans.workspace import materialize
from lakewright.sources.files import store_json

PROMPT_VERSIONS = ("current", "revised")


def grade_prompt_versions(
    cases: DataFrame,
    current: Column,
    revised: Column,
    candidate: Model,
    grader: Model,
    max_concurrent_calls: int,
    mandatory_criteria: Sequence[str] = (),
    progress: str | None = None,
) -> DataFrame:
    """Return ``(output_text, score, reasoning, error)`` per case for the ``current`` and ``revised`` templates.

    Each template is a column expression evaluated per case, such as a literal. A null template fails the case
    without calling a model. Both versions share the concurrency limit.
    """
    indexed_cases = materialize(
        cases.withColumn("number", F.monotonically_increasing_id())
    )
    templates = F.array(
        *(
            make_struct(version=name, template=template)
            for name, template in zip(PROMPT_VERSIONS, (current, revised))
        )
    )
    runs = (
        indexed_cases.select("*", F.inline(templates))
        .withColumn("prompt_template", F.col("template"))
        .drop("template")
    )
    has_template = F.isnotnull("prompt_template")
    graded = grade_cases(
        runs.filter(has_template),
        candidate,
        grader,
        max_concurrent_calls,
        mandatory_criteria,
        progress,
    )
    skipped = runs.filter(~has_template).withColumn(
        "error", F.lit("The case has no prompt")
    )

    result = F.struct("output_text", "score", "reasoning", "error")
    return (
        graded.unionByName(skipped, allowMissingColumns=True)
        .groupBy("number", "case_id", "task_id")
        .agg(
            *(
                F.max(F.when(F.col("version") == name, result)).alias(name)
                for name in PROMPT_VERSIONS
            )
        )
        .drop("number")
    )


def build_regression_report(results: DataFrame) -> DataFrame:
    """Report mean scores, regressions and improvements per task, over the cases scored under both versions."""
    current_score, revised_score = (F.col(name)["score"] for name in PROMPT_VERSIONS)
    both_scored = current_score.isNotNull() & revised_score.isNotNull()

    def mean_score(score: Column) -> Column:
        return F.coalesce(F.avg(F.when(both_scored, score)), F.lit(0.0))

    return results.groupBy("task_id").agg(
        F.count_if(both_scored).alias("compared_cases"),
        F.count_if(~both_scored).alias("failed_cases"),
        mean_score(current_score).alias("current_score"),
        mean_score(revised_score).alias("revised_score"),
        F.count_if(
            (current_score >= MIN_PASSING_SCORE) & (revised_score < MIN_PASSING_SCORE)
        ).alias("regressed"),
        F.count_if(
            (current_score < MIN_PASSING_SCORE) & (revised_score >= MIN_PASSING_SCORE)
        ).alias("improved"),
    )


def compare_prompts(
    cases: DataFrame,
    current: Column,
    revised: Column,
    candidate: Model,
    grader: Model,
    output_dir: str,
    max_concurrent_calls: int,
    mandatory_criteria: Sequence[str] = (),
    progress: str | None = None,
) -> DataFrame:
    """Write :func:`grade_prompt_versions` results as JSON to a new ``output_dir`` and return the regression report."""
    grading_args = candidate, grader, max_concurrent_calls, mandatory_criteria, progress
    return build_regression_report(
        store_json(
            grade_prompt_versions(cases, current, revised, *grading_args), output_dir
        )
    )
