"""Import hand-edited test sets: one JSON array of cases per task, with no IDs and with inputs as a JSON object."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.evaluation.datasets import (
    DATASET_SCHEMA,
    INPUT_MAP_TYPE,
    derive_case_id,
    map_to_prompt_inputs,
)
from lakewright.functions.casts import to_data_type
from lakewright.functions.collections import lookup_value
from lakewright.functions.logic import first_match
from lakewright.functions.variants import matches_type, member
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.workspace import materialize
from lakewright.sources.files import write_json
from lakewright.sources.records import (
    ORIGIN_COLUMNS,
    read_json_records,
    json_object_error,
)

ACCEPTED = "accepted"
REJECTION_REASONS = {
    "bad_inputs": "'prompt_inputs' must be an object that holds only texts",
    "bad_criteria": "'solution_criteria' must be a list that holds only texts",
}


def classify_cases(records: DataFrame) -> DataFrame:
    """Convert :func:`~lakewright.sources.records.read_json_records` rows to cases with a ``status`` and ``reason``.

    The status is 'bad_json' for an unparseable record, otherwise the first applicable key of ``REJECTION_REASONS``,
    otherwise 'accepted'. Empty objects and arrays are allowed, but nulls are not. Inputs and criteria are populated
    only for accepted cases.
    """
    record, status = F.col("record"), F.col("status")
    inputs = member(record, "prompt_inputs")
    criteria = member(record, "solution_criteria")
    rejection_rules = [
        (record.isNull(), "bad_json"),
        (~matches_type(inputs, INPUT_MAP_TYPE, nulls=False), "bad_inputs"),
        (~matches_type(criteria, "array<string>", nulls=False), "bad_criteria"),
    ]
    string_fields = "task_description", "prompt_template", "scenario"
    return records.withColumn("status", first_match(rejection_rules, ACCEPTED)).select(
        derive_case_id().alias("case_id"),
        derive_task_id_from_file().alias("task_id"),
        *(
            member(record, name).try_cast("string").alias(name)
            for name in string_fields
        ),
        F.when(
            status == ACCEPTED, map_to_prompt_inputs(inputs.try_cast(INPUT_MAP_TYPE))
        ).alias("prompt_inputs"),
        F.when(status == ACCEPTED, criteria.try_cast("array<string>")).alias(
            "solution_criteria"
        ),
        *ORIGIN_COLUMNS,
        status,
        F.coalesce(json_object_error(), lookup_value(status, REJECTION_REASONS)).alias(
            "reason"
        ),
    )


def derive_task_id_from_file() -> Column:
    """Extract the task ID from a file name such as ``12.json`` or ``_12.json``, falling back to a hash of the path."""
    file_number = F.regexp_extract(
        "source_file", r"(?i)(?:\A|/)[._]*(-?[0-9]+)\.json[^/]*\z", 1
    )
    return F.coalesce(file_number.try_cast("bigint"), F.xxhash64("source_file"))


def import_test_sets(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run :func:`classify_cases` on a file, directory or glob pattern, and return all cases.

    In the new directory ``target``, accepted cases are written to ``dataset`` in the schema that validation and grading
    expect. The rest are written to ``rejected`` as raw JSON with their source file, position and rejection reason.
    """
    is_accepted = F.col("status") == ACCEPTED
    classified = classify_cases(read_json_records(spark, source, arrays=True))
    cases = materialize(
        classified.withColumn("json", F.when(~is_accepted, F.col("json")))
    )
    writes = [
        lambda: write_json(
            cases.filter(is_accepted).select(*to_data_type(DATASET_SCHEMA).names),
            f"{target}/dataset",
        ),
        lambda: write_json(
            cases.filter(~is_accepted).select(*ORIGIN_COLUMNS, "status", "reason"),
            f"{target}/rejected",
        ),
    ]
    run_concurrently(spark, writes)
    return cases
