"""Generate synthetic test cases with a model: first scenarios for each task, then one case per scenario."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.evaluation.prompts import build_request
from lakewright.functions.documents import parse_json_strictly
from lakewright.functions.logic import let
from lakewright.operators.inference import Model, call_model
from lakewright.sources.files import write_json

# ``input_descriptions`` documents each input. It is nullable and may be omitted from a tasks DataFrame.
TASK_SCHEMA = """
    task_id bigint, task_description string, input_names array<string>, prompt_template string,
    input_descriptions map<string, string>
"""
PROMPT_INPUTS_TYPE = "array<struct<input_name: string, input_value: string>>"


def call_model_and_parse(
    output_col: str,
    parse: Callable[[Column], Column],
    requests: DataFrame,
    model: Model,
    max_concurrent_calls: int,
    progress: str | None,
) -> DataFrame:
    """Call the model and add the result of applying ``parse`` to each ``reply`` as ``output_col``.

    Rows that parse to null get an ``error`` and are retried when the run is resumed.
    """
    options = {
        "progress": progress,
        "is_usable": lambda reply: parse(reply).isNotNull(),
    }
    parsed_df = call_model(requests, model, max_concurrent_calls, **options).withColumn(
        output_col, parse(F.col("reply"))
    )
    parse_error = F.when(
        F.isnull(output_col), "The reply is not the JSON that was asked for"
    )
    return parsed_df.withColumn("error", F.coalesce("error", parse_error))


def extract_tasks(cases: DataFrame) -> DataFrame:
    """Return one row per task, using the task fields of the case with the lowest ``case_id``."""
    first_case = F.min_by(
        F.struct("task_description", "input_names", "prompt_template"), "case_id"
    ).alias("first")
    return cases.groupBy("task_id").agg(first_case).select("task_id", "first.*")


def _parse_ideas(reply: Column) -> Column:
    return parse_json_strictly(reply, "array<string>")


def _parse_case(reply: Column) -> Column:
    case = parse_json_strictly(
        reply,
        "struct<prompt_inputs: map<string, string>, solution_criteria: array<string>>",
    )
    return let(
        case,
        lambda c: F.when(
            c["prompt_inputs"].isNotNull() & c["solution_criteria"].isNotNull(), c
        ),
    )


def _get_task_fields(df: DataFrame) -> dict[str, Column]:
    field_names = ("task_description", "input_names", "input_descriptions")
    return {name: F.col(name) for name in field_names if name in df.columns}


def generate_ideas(
    tasks: DataFrame,
    model: Model,
    ideas_per_task: int,
    max_concurrent_calls: int,
    progress: str | None = None,
) -> DataFrame:
    """Return one row per task and generated ``scenario``. A failed call yields a single row with an ``error``."""
    request = build_request(
        "ideas", "task_id", **_get_task_fields(tasks), idea_count=F.lit(ideas_per_task)
    )
    return (
        call_model_and_parse(
            "ideas",
            _parse_ideas,
            tasks.withColumn("request", request),
            model,
            max_concurrent_calls,
            progress,
        )
        .select(
            *tasks.columns,
            "error",
            F.posexplode_outer("ideas").alias("idea_index", "scenario")
        )
        .filter(F.isnotnull("idea_index") | F.isnotnull("error"))
    )


def generate_cases(
    ideas: DataFrame,
    model: Model,
    max_concurrent_calls: int,
    progress: str | None = None,
) -> DataFrame:
    """Generate one case per idea, with inputs sorted by name. A ``failed`` case has an ``error`` instead of inputs."""
    request = build_request(
        "case", "case_id", **_get_task_fields(ideas), scenario=F.col("scenario")
    )
    pending = (
        ideas.filter(F.isnull("error"))
        .drop("error")
        .withColumn("case_id", F.xxhash64("task_id", "idea_index"))
    )
    sorted_inputs = (
        F.sort_array(F.map_entries("case.prompt_inputs"))
        .cast(PROMPT_INPUTS_TYPE)
        .alias("prompt_inputs")
    )
    parsed_df = call_model_and_parse(
        "case",
        _parse_case,
        pending.withColumn("request", request),
        model,
        max_concurrent_calls,
        progress,
    )
    cases = parsed_df.select(
        *pending.columns, sorted_inputs, "case.solution_criteria", "error"
    )
    all_cases = cases.unionByName(
        ideas.filter(F.isnotnull("error")), allowMissingColumns=True
    )
    return all_cases.withColumn("failed", F.isnotnull("error"))


def generate_dataset(
    tasks: DataFrame,
    model: Model,
    target: str,
    max_concurrent_calls: int,
    ideas_per_task: int = 3,
    progress: str | None = None,
) -> DataFrame:
    """Generate cases, write the successful ones as JSON to the new directory ``target``, and return all cases."""
    ideas = generate_ideas(tasks, model, ideas_per_task, max_concurrent_calls, progress)
    cases = generate_cases(ideas, model, max_concurrent_calls, progress=progress)
    write_json(cases.filter(~F.col("failed")).drop("error", "failed"), target)
    return cases
