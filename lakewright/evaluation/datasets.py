"""Read test sets and validate them against their tasks before incurring any model call costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.evaluation.generation import PROMPT_INPUTS_TYPE, TASK_SCHEMA
from lakewright.functions.casts import to_data_type
from lakewright.functions.variants import cast_if_type_matches, member
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import materialize
from lakewright.sources.files import write_json
from lakewright.sources.records import (
    ORIGIN_COLUMNS,
    read_json_records,
    parse_record_fields,
)

DATASET_SCHEMA = f"""
    case_id bigint, task_id bigint, task_description string, prompt_template string, scenario string,
    prompt_inputs {PROMPT_INPUTS_TYPE}, solution_criteria array<string>
"""
INPUT_MAP_TYPE = "map<string, string>"
VALIDATION_COLUMNS = (
    "missing_inputs",
    "unknown_inputs",
    "criteria_count",
    "valid",
    "reasons",
)
# Grading becomes less reliable with more criteria than this.
MAX_CRITERIA = 4


def read_dataset(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Read test cases from JSON Lines or, with ``arrays``, from files that each contain one JSON array of cases.

    ``prompt_inputs`` may be a list of entries or an object, and a missing ``case_id`` is generated. Malformed records
    and type mismatches do not fail the read: they get a ``read_error`` and an ``origin`` (file, position and raw text).
    """
    inputs_from_object = map_to_prompt_inputs(
        cast_if_type_matches(member(F.col("record"), "prompt_inputs"), INPUT_MAP_TYPE)
    )
    cases = parse_record_fields(
        read_json_records(spark, path, arrays),
        DATASET_SCHEMA,
        {"prompt_inputs": inputs_from_object},
    )
    origin = F.when(F.isnotnull("read_error"), F.struct(*ORIGIN_COLUMNS))
    return cases.withColumns(
        {"case_id": F.coalesce("case_id", derive_case_id()), "origin": origin}
    ).drop(*ORIGIN_COLUMNS)


def map_to_prompt_inputs(inputs: Column) -> Column:
    """Convert a map of inputs to a ``prompt_inputs`` array, sorted by name."""
    return F.sort_array(F.map_entries(inputs)).cast(PROMPT_INPUTS_TYPE)


def derive_case_id() -> Column:
    """Hash a record's source file and its array position or line text into an ID that does not depend on other content."""
    return F.xxhash64(
        "source_file", "position", F.when(F.isnull("position"), F.col("json"))
    )


def read_error(cases: DataFrame) -> Column:
    """Return the ``read_error`` column, or null if it is absent, as it is for cases loaded from a table."""
    return (
        F.col("read_error")
        if "read_error" in cases.columns
        else F.lit(None).cast("string")
    )


def check_cases(cases: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the ``VALIDATION_COLUMNS`` to each case. ``tasks`` has one row per task with its ``input_names``.

    A case is ``valid`` if it has no read error, supplies values for exactly those names and has 1 to ``MAX_CRITERIA``
    criteria. Null arrays are treated as empty, null entries are ignored, and an unknown task expects no inputs. If a
    task has ``input_descriptions``, the ``reasons`` include them to make missing inputs easier to fix.
    """

    def compact_or_empty(values: Column) -> Column:
        return F.coalesce(F.array_compact(values), F.array())

    def format_missing_input(name: Column) -> Column:
        return F.concat_ws(
            ": ",
            F.format_string("Lacks the input '%s'", name),
            F.col("spec.input_descriptions")[name],
        )

    specs = tasks.to(to_data_type(TASK_SCHEMA)).select(
        "task_id", F.struct("*").alias("spec")
    )
    expected_names = compact_or_empty(F.col("spec.input_names"))
    supplied_names = compact_or_empty(
        F.filter("prompt_inputs", lambda entry: entry["input_value"].isNotNull())[
            "input_name"
        ]
    )
    criteria_count = F.col("criteria_count")
    count_error = F.format_string(
        f"Has %d criteria instead of 1 to {MAX_CRITERIA}", criteria_count
    )
    reasons = F.concat(
        F.array_compact(F.array(read_error(cases))),
        F.transform("missing_inputs", format_missing_input),
        F.transform(
            "unknown_inputs",
            lambda name: F.format_string("Has the unknown input '%s'", name),
        ),
        F.array_compact(
            F.array(F.when(~criteria_count.between(1, MAX_CRITERIA), count_error))
        ),
    )
    return (
        skew_join(cases, specs, ["task_id"], "left", split_by="case_id")
        .withColumn(
            "missing_inputs",
            F.sort_array(F.array_except(expected_names, supplied_names)),
        )
        .withColumn(
            "unknown_inputs",
            F.sort_array(F.array_except(supplied_names, expected_names)),
        )
        .withColumn(
            "criteria_count", F.size(compact_or_empty(F.col("solution_criteria")))
        )
        .withColumn("reasons", reasons)
        .withColumn("valid", F.size("reasons") == 0)
        .select(*cases.columns, *VALIDATION_COLUMNS)
    )


def validate_dataset(cases: DataFrame, tasks: DataFrame, target: str) -> DataFrame:
    """Run :func:`check_cases`, write its results to the new directory ``target``, and return them.

    Valid cases are written unchanged to ``dataset``. Invalid cases are written to ``rejected`` with their
    validation columns.
    """
    validated_df = materialize(check_cases(cases, tasks))
    writes = [
        lambda: write_json(
            validated_df.filter("valid").drop(
                *VALIDATION_COLUMNS, "read_error", "origin"
            ),
            f"{target}/dataset",
        ),
        lambda: write_json(validated_df.filter(~F.col("valid")), f"{target}/rejected"),
    ]
    run_concurrently(cases.sparkSession, writes)
    return validated_df
